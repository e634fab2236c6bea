import datetime as dt

from feedlake.__main__ import _job_names, _options


def test_options_and_job_names():
    opts = _options(["run_dates=2024-01-01,2024-01-02", "flow=S0142", "max_rounds=2"])
    assert opts == {"run_dates": [dt.date(2024, 1, 1), dt.date(2024, 1, 2)], "flow": "S0142", "max_rounds": 2}
    names = _job_names()
    assert {"daily_ingest", "backfill_ingest", "listing_validate", "flow_freshness"} <= set(names)
    assert not any(n.startswith("_") for n in names)
