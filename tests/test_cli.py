from pathlib import Path

from martwright.cli import main
from martwright.config import load_job
from martwright.datasets import DATASETS


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert (
        "revenue_mart                  Revenue by customer state."
        in capsys.readouterr().out.splitlines()
    )


def test_example_job_loads_and_omits_passwords_from_repr(monkeypatch):
    # These are dummy passwords.
    monkeypatch.setenv("WAREHOUSE_PASSWORD", "not-a-real-one")
    monkeypatch.setenv("SHOP_PASSWORD", "nor-this")
    job = load_job(str(Path(__file__).parent.parent / "examples" / "refresh.toml"))
    assert [source.dataset for source in job.sources] == list(DATASETS)
    assert job.warehouse.options == {
        "user": "loader",
        "password": "not-a-real-one",
    } and "not-a-real" not in repr(job)
    assert not job.types.is_time("updated_by") and job.types.is_time(
        "order_approved_at"
    )


def test_ingest_reports_loaded_records_and_quarantined_files(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good.json").write_text('[{"order_id": "1"}, {"order_id": "2"}]')
    (tmp_path / "in" / "cut.json").write_text("[{")
    main(
        [
            "ingest",
            "orders",
            "--files",
            f"{tmp_path}/in",
            "--format",
            "json",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert "2 records loaded, 1 files set aside" in capsys.readouterr().out
