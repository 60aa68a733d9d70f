"""The list of states to crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.storage import StoragePath

# Postal codes of the 50 US states, DC, Puerto Rico and the Virgin Islands, sorted by name.
US_STATE_CODES = """
    AL AK AZ AR CA CO CT DE DC FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT
    NE NV NH NJ NM NY NC ND OH OK OR PA PR RI SC SD TN TX UT VT VI VA WA WV WI WY
""".split()


def read_states(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Return ``state_code, state_no`` from a file with one code per line, or `US_STATE_CODES`.

    Codes are numbered from 1 in file order. Blank lines and surrounding whitespace are ignored.
    """
    if path is None:
        codes_df = spark.range(1).select(F.lit(US_STATE_CODES).alias("codes"))
    else:
        StoragePath(spark, path).require()
        text_df = spark.read.text(path, wholetext=True)
        tokens = F.regexp_extract_all("value", F.lit(r"\S+"), 0)
        codes_df = text_df.select(tokens.alias("codes"))
    indexed_df = codes_df.select(F.posexplode("codes").alias("index", "state_code"))
    return indexed_df.select("state_code", (F.col("index") + 1).alias("state_no"))
