"""The fifteen declared checks, recounted in pandas from the same model tables."""

from __future__ import annotations

from stockyard.jobs.context import Run
from stockyard.jobs import models
from stockyard.plans.quality_checks import quality_checks
from stockyard.plans.history import with_calendar

DECLARED = {
    "clean_companies": (["company_id", "company_name"], ["company_id"]),
    "clean_quotes": (["stock_symbol", "company_name", "as_of_date", "trade_date", "loaded_at"], []),
    "share_history": (
        ["stock_date_key", "stock_symbol", "company_name", "as_of_date", "trade_date", "loaded_at"],
        ["stock_date_key"],
    ),
}


def _recount(frames):
    out = {}
    for model, (not_null, unique) in DECLARED.items():
        pdf = frames[model].toPandas()
        for c in not_null:
            out[(model, c, "not_null")] = int(pdf[c].isna().sum())
        for c in unique:
            counts = pdf[c].dropna().value_counts()
            out[(model, c, "unique")] = int((counts > 1).sum())
    return out


def test_checks_count_failures_like_pandas(spark, odd_dir):
    run = Run(spark, odd_dir)
    frames = {
        "clean_companies": models.company_rows(run),
        "clean_quotes": models.live_quotes(run),
        "share_history": with_calendar(models.quote_history(run)),
    }
    got = {(r.model, r.column_name, r.check_name): (r.failures, r.passed) for r in quality_checks(
        frames["clean_companies"], frames["clean_quotes"], frames["share_history"]).collect()}
    want = _recount(frames)
    assert len(got) == 15
    assert {k: v[0] for k, v in got.items()} == want
    assert all(passed == (failures == 0) for failures, passed in got.values())
