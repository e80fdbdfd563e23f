"""Tests for jobs running in a caller-provided SparkSession. All transactions are synthetic."""

from swipewatch.operators.enrichment import enrich
from swipewatch.session import prepare_session
from swipewatch.sources.tables import read_table


def test_training_rows_skip_whole_stage_codegen_for_huge_methods(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.maxFields", "100")
    folder.add(
        "card_transactions",
        [{"row_id": n, "account_id": "a", "amount": float(n)} for n in range(3)],
    )
    filled_df = enrich(read_table(session, folder.path, "card_transactions")).fillna(0)
    rdd = filled_df._jdf.queryExecution().executedPlan().execute()
    assert rdd.scope().get().name() == "Project"
    assert rdd.count() == 3


def test_prepare_session_preserves_custom_huge_method_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "20000")
    prepare_session(session)
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == "20000"
