"""Data quality audits for issues that pass validation or would distort published metrics."""
