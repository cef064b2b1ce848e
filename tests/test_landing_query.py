"""The landing copy of every sales file reads back as exactly the landed rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from helpers import assert_same_bag
from starmill.plans.ingestion import SALES_TEXT_COLUMNS, land_sales_files
from starmill.sources.files import read_landed
from starmill.sources.landing import read_landed_csv


def test_landed_copies_hold_the_input_rows(spark, odd):
    destination = tempfile.mkdtemp(prefix="landing-") + "/sales"
    counts = land_sales_files(spark, odd, destination).collect()
    raw = read_landed(spark, odd, "sales_txn_raw")
    expected = raw.groupBy("source_file").count().collect()
    assert sorted((r.source_file, r.rows_copied) for r in counts) == sorted((r.source_file, r["count"]) for r in expected)
    back = read_landed_csv(spark, destination, SALES_TEXT_COLUMNS, "source_file").collect()
    as_text = raw.select(*[F.col(c).cast("string").alias(c) for c in SALES_TEXT_COLUMNS], "source_file").collect()
    assert_same_bag(back, as_text, [*SALES_TEXT_COLUMNS, "source_file"], "landed copies")
