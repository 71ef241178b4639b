"""Physical plans keep the properties the jobs are designed for at scale."""

from __future__ import annotations

import re

import pytest

from cardrisk.operators.flatten import account_profile
from cardrisk.plans import bank, evaluation, messages, records, scoring
from cardrisk.sources.tables import read_bank_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "flatten_transactions": records.flatten_transactions,
    "make_features": records.make_features_job,
    "score_messages": scoring.score_messages_job,
    "experiment_group_summary": evaluation.experiment_group_summary,
    "district_risk_profile": evaluation.district_risk_profile,
    "evaluate_auc_by_release": evaluation.evaluate_auc_by_release,
    "per_account_spend_ratio": bank.per_account_spend_ratio,
    "validate_bank_txns": bank.validate_bank_txns,
    "numeric_feature_drift": evaluation.numeric_feature_drift,
    "metric_wide_by_test": messages.metric_wide_by_test,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_pairing_joins(spark, small, name):
    plan = _plan(JOBS[name](spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _read_schemas(df, capsys) -> list[set[str]]:
    df.explain(mode="formatted")
    out = capsys.readouterr().out
    return [set(re.findall(r"([A-Za-z_]\w*):", m)) for m in re.findall(r"ReadSchema: struct<(.*)>", out)]


def test_flatten_scans_read_only_the_columns_they_use(spark, small, capsys):
    t = read_bank_tables(spark, small)
    profile = account_profile(*[t[n] for n in ("accounts", "districts", "dispositions", "cards", "loans")])
    schemas = _read_schemas(profile, capsys)
    accounts = [s for s in schemas if "frequency" in s]
    loans = [s for s in schemas if "payments" in s]
    dispositions = [s for s in schemas if "disp_id" in s and "card_id" not in s and "issued" not in s]
    assert accounts and all("date" not in s for s in accounts)
    assert loans and all("loan_id" not in s for s in loans)
    assert dispositions and all("client_id" not in s for s in dispositions)


def test_scoring_runs_python_only_to_decode(spark, small):
    plan = _plan(scoring.score_messages_job(spark, small))
    assert plan.count("MapInArrow") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_no_window_gathers_a_whole_table(spark, small):
    # A window with no partition key moves its whole input into one task; only the
    # finished small aggregates (one row per category or per top-k row) may use one.
    for name in ("flatten_transactions", "per_account_spend_ratio", "validate_bank_txns", "make_features"):
        plan = _plan(JOBS[name](spark, small))
        assert "SinglePartition" not in plan, name


def test_constant_fits_read_only_five_transaction_columns(spark, small, capsys):
    from cardrisk.operators.stats import FIT_COLUMNS, fit_transactions
    from cardrisk.sources.tables import read_table

    schemas = _read_schemas(fit_transactions(read_table(spark, small, "bank_txns")), capsys)
    assert schemas == [set(FIT_COLUMNS)]


def test_scoring_never_shuffles_decoded_rows(spark, small):
    plan = _plan(scoring.score_messages_job(spark, small))
    above_decode = plan[:plan.index("MapInArrow")]
    exchanges = re.findall(r"(\w*Exchange)\b", above_decode)
    assert all(e == "BroadcastExchange" for e in exchanges), exchanges


@pytest.mark.parametrize("job", [evaluation.district_risk_profile, evaluation.blacklist_effectiveness,
                                 evaluation.experiment_group_summary])
def test_reports_decode_the_log_once(spark, small, job):
    assert _plan(job(spark, small)).count("MapInArrow") == 1
