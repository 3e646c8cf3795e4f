"""Builders for small synthetic test corpora."""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """a b anchor block bytes chain digest distance end hits ids kept label lines n_words
part population row salt seed shard size spans start tokens words""".split()


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with the given schema, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    return make_df(spark, list(texts.items()), DOCUMENTS_SCHEMA)


def make_edge_case_documents(
    spark: SparkSession, texts: dict[int, str | None]
) -> DataFrame:
    """Create a documents DataFrame with extra rows and columns that must not affect results.

    The extra rows are an exact duplicate, a null text for an existing id, and a row with a null id.
    """
    first_row = next(row for row in texts.items() if row[1])
    rows = [*texts.items(), first_row, (first_row[0], None), (None, first_row[1])]
    return with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))


class TextGenerator(random.Random):
    """Generates random words, prose and word substitutions."""

    def words(self, count: int) -> list[str]:
        letters = string.ascii_lowercase + "éü"
        return [
            "".join(self.choices(letters, k=self.randint(3, 8))) for _ in range(count)
        ]

    def prose(self, count: int) -> str:
        words = self.words(count)
        sentences = (
            " ".join(words[i : i + 11]).capitalize() + "." for i in range(0, count, 11)
        )
        return "".join(sentence + self.choice("  \n") for sentence in sentences).strip()

    def substituted(self, words: list[str], positions) -> list[str]:
        positions = set(positions)
        return [
            self.words(1)[0] if i in positions else word for i, word in enumerate(words)
        ]
