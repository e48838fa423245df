"""Languages of stored pages whose markup says nothing or something wrong."""

import os

import pytest
from pyspark.sql import functions as F

from dayfold.llm import language
from dayfold.llm.staging import documents
from dayfold.sources.tables import read_table

LANG = r"(?i)(<html\b[^>]*?\blang\s*=\s*[\"']?)[A-Za-z]+"


@pytest.mark.parametrize("told", ["", "wrong"])
def test_text_and_host_outweigh_a_missing_or_wrong_declaration(spark, told):
    """One page in three loses its declaration or gets that of another language."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, pages = documents(spark, folder), read_table(spark, folder, "pages")
    languages = sorted(r.lang for r in docs.select("lang").distinct().collect() if r.lang)
    declared = F.lower(F.regexp_extract("html", LANG.replace(")[A-Za-z]+", ")([A-Za-z]+)"), 2))
    pages = pages.withColumn("true", declared).where(F.col("true").isin(languages)).withColumn("damaged", F.crc32(F.col("url").cast("binary")) % 3 == 0)
    following = F.create_map(*(F.lit(x) for pair in zip(languages, languages[1:] + languages[:1], strict=True) for x in pair))
    other = following[F.col("true")] if told else F.lit("")
    html = F.regexp_replace(F.col("html"), F.lit(LANG), F.concat(F.lit("$1"), other))
    pages = pages.withColumn("html", F.when(F.col("damaged"), html).otherwise(F.col("html")))
    found = language.identify(pages, docs).join(pages.select("page_id", "true", "damaged"), "page_id").where("damaged").collect()
    right = sum(r.language == r.true for r in found)
    assert all(r.declared != r.true for r in found)
    assert len(found) > 50 and right >= 0.95 * len(found), (right, len(found))
