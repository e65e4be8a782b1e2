"""CSV delivery checks for header drift and values that would silently be parsed as null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.labels import NULL_TEXT
from spokewise.functions.parsing import NULL_VALUES
from spokewise.operators.reshape import union_by_name
from spokewise.sources.csv_records import (
    EXTRACTS,
    RECORD_SCHEMA,
    CsvDelivery,
    CsvExtract,
    expected_column_names,
    header_column_names,
)
from spokewise.sources.store import Transaction, Table

FAULTY_RECORDS = Table("faulty_records")


def detect_header_drift(records: DataFrame) -> DataFrame:
    """Report the missing, extra and duplicate columns in each delivered file."""

    def format_names(names: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(names)), ",")

    duplicate_names = F.filter(
        "names", lambda name, index: F.array_position("names", name) <= index
    )
    return (
        records.groupBy("kind", "file_name", "header_line")
        .agg(F.count("*").alias("record_count"))
        .withColumns(
            {"names": header_column_names(), "expected": expected_column_names()}
        )
        .withColumns(
            {
                "column_count": F.size("names"),
                "missing_columns": format_names(F.array_except("expected", "names")),
                "extra_columns": format_names(F.array_except("names", "expected")),
                "clashing_columns": format_names(duplicate_names),
            }
        )
        .drop("names", "expected")
    )


def parse_with_problems(delivery: CsvDelivery, extract: CsvExtract) -> DataFrame:
    """Parse the records of ``extract`` into typed columns plus a ``problems`` array, empty for valid records."""

    def build_problem(
        name: Column | str,
        column_name: Column | None = None,
        text: Column | None = None,
    ) -> Column:
        fields = {"problem": name, "column_name": column_name, "field_text": text}
        return F.struct(
            *[
                F.lit(value).cast("string").alias(field_name)
                for field_name, value in fields.items()
            ]
        )

    def check_value(is_null: Column, index: Column) -> Column:
        text = F.col("texts")[index]
        return F.when(
            is_null & ~text.isin(*NULL_VALUES, NULL_TEXT),
            build_problem("bad_value", extract.names()[index], text),
        )

    field_count_diff = F.col("surplus_fields")
    field_count_problem = F.when(
        field_count_diff != 0,
        build_problem(
            F.when(field_count_diff < 0, "too_few_fields").otherwise("too_many_fields")
        ),
    )
    value_problems = F.transform(F.array(*map(F.isnull, extract.schema)), check_value)
    problems = F.array_compact(F.array_append(value_problems, field_count_problem))
    return delivery.parse(extract).select(
        *RECORD_SCHEMA, *extract.schema, problems.alias("problems")
    )


def is_faulty() -> Column:
    """Return a predicate matching records in which ``parse_with_problems`` found a problem."""
    return F.size("problems") > 0


def filter_faulty_records(*parsed_dfs: DataFrame) -> DataFrame:
    """Return the faulty records in their raw form, along with their ``problems``."""
    return union_by_name(
        *[df.select(*RECORD_SCHEMA, "problems") for df in parsed_dfs]
    ).filter(is_faulty())


def quarantine_faulty_records(draft: Transaction, delivery: CsvDelivery) -> DataFrame:
    """Save a delivery's faulty records to ``FAULTY_RECORDS`` and return the saved rows."""
    faulty_records = filter_faulty_records(
        *[parse_with_problems(delivery, extract) for extract in EXTRACTS]
    )
    return draft.replace(FAULTY_RECORDS, faulty_records)


def explode_problems(faulty_records: DataFrame) -> DataFrame:
    """Explode the output of ``filter_faulty_records`` into one row per problem."""
    return faulty_records.select("record_id", "file_name", F.inline("problems"))
