"""Edge-case input files and reference parsers that read them one at a time with the standard library."""

import csv
import io
import json
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from martwright.functions.text import NULL_TOKENS

# Synthetic test data; many of the files are deliberately malformed.
_CONTENTS = {
    ("customers", "csv"): [
        "",
        "\n\r\n",
        "\ufeff",
        "customer_id,customer_city",
        '\ufeff"customer_id", Customer City ,CUSTOMER_CITY,extra\r\n\r\n1," a,""b""\r\nc\\",no,x\r\n2\r\n"",NA\r\n',
        'customer_id,customer_city\n1,"unclosed\n2,b\n',
        'customer_id,customer_city\n1,"ends in an escaped quote""',
        "customer_id\n1\n2,surplus\n",
        'customer_id,\n \n""\n,\n"N/A", NA\n',
        'customer_id,customer_city\n1,"' + 'long ""text"", ' * 5000 + '"',
        "NA,null,,\n1,2,3,4\n",
    ],
    ("orders", "json"): [
        "",
        "[]",
        " {} ",
        "null",
        '[{}, {"order_id": null, " Order Status ": "NA", "order_status": "second"}, {"order_id": "\\u00e9\\n"}]',
        '{"order_id": {"2": "c", "0": "a"}, "ORDER_ID": {"0": "no"}, "customer_id": {"10": ""}, "order_status": {}}',
        '[{"order_id": "1"}] trailing',
        '[{"order_id": "1"}], [{"order_id": "2"}]]',
        '[{"order_id": "1"}, {"order_id": ',
        "[{'order_id': '1'}]",
        '[{"order_id": "1"}, null]',
        '[{"order_id": "1"}, 2]',
        '{"order_id": "1"}',
        '{"order_id": {"first": "1"}}',
        '{"order_id": {"0": "1"}, "customer_id": null}',
    ],
    ("products", "xml"): [
        "",
        "<products/>",
        '<?xml version="1.0" encoding="utf-8"?><a><b PRODUCT_ID=" 1"><product_weight_g/></b><c/></a>',
        "<a><p><product_id>&#233;&lt;<![CDATA[&]]><!-- note --> </product_id></p></a>",
        "<a><p><product_width_cm>nan</product_width_cm></p></a>",
        "<a><p><product_id>1</product_id></p><p>",
        "<a><p/></a><a/>",
        "<a><p><product_id>&unknown;</product_id></p></a>",
    ],
    ("sellers", "json"): ['[{"seller_id": "1"}]'] * 3,
    ("reviews", "csv"): [
        'review_id,review_comment_message\r\n1," 😀 ""a""\r\nb\\ "\r\n'
    ],
    ("returns", "csv"): ["a,b\n1,2\n3\n"],
    ("customers", "CSV"): ["customer_id\n1\n"],
}
EDGE_CASE_FILES = [
    (f"{dataset}.{fmt}", dataset, fmt, text)
    for (dataset, fmt), texts in _CONTENTS.items()
    for text in texts
]

Document = tuple[list[str], dict[int, list[tuple[str, str | None]]]]


def read_document(file_format: str, content: str) -> Document | None:
    """Return a file's column names and its records keyed by record number, or ``None`` if it cannot be parsed."""
    try:
        return {"csv": _read_csv, "json": _read_json, "xml": _read_xml}[file_format](
            content
        )
    except (KeyError, ValueError, AttributeError, csv.Error, ExpatError):
        return None


def _normalize_null_tokens(records) -> dict:
    return {
        n: [(name, None if value in NULL_TOKENS else value) for name, value in r]
        for n, r in enumerate(records, 1)
    }


def _read_csv(content: str) -> Document:
    header, *rows = filter(
        None,
        csv.reader(
            io.StringIO(content.removeprefix("\ufeff"), newline=""), strict=True
        ),
    )
    if any(len(row) > len(header) for row in rows):
        raise ValueError("surplus fields")
    return header, _normalize_null_tokens(zip(header, row) for row in rows)


def _read_json(content: str) -> Document:
    document = json.loads(content)
    if isinstance(document, list):
        records = {
            record_no: list(record.items())
            for record_no, record in enumerate(document, 1)
        }
        return [name for record in document for name in record], records
    records = {}
    for name, cells in document.items():
        for row_index, value in cells.items():
            records.setdefault(int(row_index) + 1, []).append((name, value))
    return list(document), records


def _read_xml(content: str) -> Document:
    def get_children(node, *node_types):
        return [child for child in node.childNodes if child.nodeType in node_types]

    def get_text(node) -> str:
        return "".join(
            child.data
            for child in get_children(node, node.TEXT_NODE, node.CDATA_SECTION_NODE)
        )

    root = minidom.parseString(content).documentElement
    records = [
        [
            *record.attributes.items(),
            *(
                (field.tagName, get_text(field))
                for field in get_children(record, root.ELEMENT_NODE)
            ),
        ]
        for record in get_children(root, root.ELEMENT_NODE)
    ]
    return [name for record in records for name, _ in record], _normalize_null_tokens(
        records
    )
