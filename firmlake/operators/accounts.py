"""Parse annual statements from responses, run balance checks and enrich them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake import documents
from firmlake.functions.balance import flag_balance
from firmlake.functions.json import document_schema, parse_json
from firmlake.functions.measures import is_set
from firmlake.operators.merge import resolve_upserts
from firmlake.operators.responses import RESPONSE_ORDER, get_latest_responses
from firmlake.tables import ACCOUNTS

# Values of accounts_type for standalone company accounts and consolidated group accounts.
COMPANY_ACCOUNTS = "SELSKAP"
GROUP_ACCOUNTS = "KONSERN"

KEY_FIGURES = (
    "revenue",
    "operating_profit",
    "net_profit",
    "assets",
    "equity",
    "liabilities",
)
STATEMENT_ORDER = (*RESPONSE_ORDER, "item_no")
PERIOD_END_PATH = "regnskapsperiode.tilDato"


def is_single_statement() -> Column:
    """Check whether ``body`` is a single statement rather than the usual JSON array."""
    return F.col("body").rlike(r"^\s*\{")


def fiscal_year_sql(statement: str) -> str:
    """Build SQL to extract the leading year of a parsed statement's period end, null if absent."""
    period_end = f"{statement}.{PERIOD_END_PATH}"
    return f"if({period_end} rlike '^[0-9]{{4}}', int(left({period_end}, 4)), null)"


def _with_items(df: DataFrame, item_type: str, output_col: str) -> DataFrame:
    """Add ``readable`` and the items parsed from ``body``, wrapping a single object in an array."""
    df = df.drop("readable")
    shape = F.when(is_single_statement(), "one").otherwise("many")
    parsed = parse_json(df, "body", shape, one=item_type, many=f"array<{item_type}>")
    items = F.expr("if(one is null, many, array(one))").alias(output_col)
    return parsed.select(*df.columns, "readable", items)


def with_statements(answers: DataFrame) -> DataFrame:
    """Add ``readable`` and the parsed ``statements``, unless the responses are already parsed."""
    if "statements" in answers.columns:
        return answers
    return _with_items(answers, document_schema(documents.STATEMENT), "statements")


def flatten_accounts(answers: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Flatten responses to one typed row per statement, optionally keeping its JSON in ``raw``.

    Statements without a fiscal year are dropped, and a missing type defaults to company accounts.
    ``org_id`` comes from the request, regardless of which company the statement names.
    """
    df = with_statements(answers)
    raw_cols = []
    if keep_raw:
        # Most bodies contain a single statement, whose JSON can be extracted without reparsing.
        is_single = F.size("statements") == 1
        single_json = F.when(is_single, F.btrim("body", F.lit("[] \t\r\n")))
        df = df.withColumns(
            {"only_text": single_json, "body": F.when(~is_single, F.col("body"))}
        )
        df = _with_items(df, "string", "texts")
        raw_cols = [F.coalesce("only_text", F.get("texts", "item_no")).alias("raw")]
    field_cols = {field.name: field.read("statement") for field in documents.STATEMENT}
    accounts_type = F.nullif(field_cols.pop("accounts_type"), F.lit(""))
    return (
        df.select("*", F.posexplode("statements").alias("item_no", "statement"))
        .select(
            "response_id",
            "item_no",
            "org_id",
            F.expr(fiscal_year_sql("statement")).alias("fiscal_year"),
            F.coalesce(accounts_type, F.lit(COMPANY_ACCOUNTS)).alias("accounts_type"),
            *field_cols.values(),
            "fetched_at",
            *raw_cols,
        )
        .filter(F.col("fiscal_year").isNotNull())
    )


def extract_statement_documents(answers: DataFrame) -> DataFrame:
    """Extract the raw JSON of each statement in the responses into a ``doc`` column."""
    texts = _with_items(answers.select("body"), "string", "texts")
    return texts.select(F.explode("texts").alias("doc")).filter(
        F.col("doc").startswith("{")
    )


def get_statement_upserts(accounts: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the statements in ``answers`` to insert or update in ``accounts``."""
    statements = flatten_accounts(answers, keep_raw=True).withColumn(
        "from_report", F.lit(False)
    )
    non_report_accounts = accounts.filter(~is_set("from_report"))
    return resolve_upserts(
        non_report_accounts, statements, ACCOUNTS.key, STATEMENT_ORDER
    )


def filter_company_accounts(accounts: DataFrame) -> DataFrame:
    """Keep standalone company statements, excluding consolidated group statements."""
    return accounts.filter(F.col("accounts_type") == COMPANY_ACCOUNTS)


def build_balance_check_view(accounts: DataFrame) -> DataFrame:
    """Add the balance check to the stored statements and drop their lineage columns."""
    return flag_balance(accounts.drop("response_id", "item_no", "raw", "from_report"))


def enrich_accounts(
    accounts: DataFrame, sample: DataFrame, entities: DataFrame
) -> DataFrame:
    """Add each statement's balance check and, where available, its stratum and company details."""
    return (
        flag_balance(accounts)
        .join(sample.select("org_id", "stratum", "rule"), "org_id", "left")
        .join(
            entities.select("org_id", "name", "industry_code", "legal_form"),
            "org_id",
            "left",
        )
    )


def reconcile_accounts(sample: DataFrame, responses: DataFrame) -> DataFrame:
    """Summarise and reconcile the latest accounts response for each sampled company."""
    return reconcile_latest_responses(
        get_latest_responses(sample, responses, "accounts")
    )


def reconcile_latest_responses(latest_responses: DataFrame) -> DataFrame:
    """Summarise and reconcile the accounts responses returned by ``get_latest_responses``.

    Figures come from each response's first statement. ``assets_gap`` is assets minus the stated
    total of equity and liabilities, and ``sum_gap`` is that total minus the sum of its components.
    """
    field_names = ("period_end", "currency", *KEY_FIGURES, "equity_and_liabilities")
    fields = [field for field in documents.STATEMENT if field.name in field_names]
    statements = F.array_compact("items")
    count = F.coalesce(F.array_size(statements), F.lit(0))
    stated_total = F.col("equity_and_liabilities")
    return (
        _with_items(latest_responses, document_schema(fields), "items")
        .withColumns({"statements": count, "first": F.get(statements, 0)})
        .select(
            "org_id",
            "stratum",
            (F.col("statements") > 0).alias("found"),
            "statements",
            "http_error",
            *(field.read("first") for field in fields),
        )
        .withColumns(
            {
                "assets_gap": F.col("assets") - stated_total,
                "sum_gap": stated_total - (F.col("equity") + F.col("liabilities")),
            }
        )
    )
