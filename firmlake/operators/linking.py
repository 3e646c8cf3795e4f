"""Link listed shares to registered companies by name, since they have no common identifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.frames import count_by
from firmlake.operators.joins import join_summary
from firmlake.operators.merge import latest_per_key
from firmlake.store.scratch import materialize

# Suffixes that an exchange adds to a name, in the order in which they are stripped.
LISTING_SUFFIXES = (" ASA", " S.A.", " plc")


def _words(name: Column) -> Column:
    tokens = F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.sort_array(F.array_distinct(tokens))


def _listed(issuers: DataFrame) -> DataFrame:
    stripped = F.col("issuer_name")
    for suffix in LISTING_SUFFIXES:
        stripped = F.regexp_replace(stripped, rf"\Q{suffix}\E\z", "")
    lowercase_name = F.lower("issuer_name").alias("spelling")
    return issuers.select(
        "ticker", "issuer_name", _words(stripped).alias("wanted"), lowercase_name
    )


def _prepare_company_names(entities: DataFrame) -> DataFrame:
    return entities.select(
        F.struct("org_id", F.col("name").alias("registered_name"), "legal_form").alias(
            "company"
        ),
        _words(F.col("name")).alias("words"),
        F.lower("name").alias("spelling"),
    )


def link_by_exact_name(issuers: DataFrame, entities: DataFrame) -> DataFrame:
    """Link tickers to companies by exact name, ignoring case. Ties go to the lowest ``org_id``."""
    issuer_names = _listed(issuers).filter(F.size("wanted") > 0)
    exact_matches = (
        _prepare_company_names(entities)
        .groupBy("spelling")
        .agg(F.min("company").alias("company"))
        .join(issuer_names, "spelling", "left_semi")
    )
    return join_summary(issuer_names, exact_matches, ["spelling"]).select(
        "ticker", "company.*"
    )


def resolve_issuer_links(
    issuers: DataFrame, entities: DataFrame, verified: DataFrame
) -> DataFrame:
    """Return each issuer with its verified or exactly matched ``org_id``, or null if it has none.

    A ticker's latest ``verified`` link overrides the name match, even if it marks the issuer as
    absent from the register, such as a foreign company that shares a registered company's name.
    Fuzzy matches are never used.
    """
    overrides = latest_per_key(verified, ["ticker"], ["verified_at", "org_id"])
    return (
        issuers.join(link_by_exact_name(issuers, entities), "ticker", "left")
        .join(
            overrides.select("ticker", F.struct("org_id").alias("by_hand")),
            "ticker",
            "left",
        )
        .selectExpr(
            "ticker",
            "issuer_name",
            "if(by_hand is null, org_id, by_hand.org_id) as org_id",
            "by_hand is not null as verified",
        )
    )


def link_issuers(
    issuers: DataFrame, entities: DataFrame, max_reported: int = 5
) -> DataFrame:
    """Link each ticker to a company whose name contains every token of the issuer's stripped name.

    An ``exact_match`` is preferred. Otherwise the candidate with the lowest ``org_id`` is used, and
    these fuzzy matches are often wrong. All candidates are considered, but the ``candidates`` count
    is capped at ``max_reported``, like a page of search results.
    """
    issuer_names = _listed(issuers)
    candidates = _candidates(
        issuer_names.select("wanted").distinct(), _prepare_company_names(entities)
    )
    exact_matches = link_by_exact_name(issuers, entities).selectExpr(
        "ticker", "struct(org_id, registered_name, legal_form) as namesake"
    )
    capped_count = F.least(F.coalesce("found", F.lit(0)), F.lit(max_reported)).cast(
        "int"
    )
    return (
        join_summary(issuer_names, candidates, ["wanted"], "left")
        .join(exact_matches, "ticker", "left")
        .withColumn("link", F.coalesce("namesake", "first"))
        .select(
            "ticker",
            "issuer_name",
            capped_count.alias("candidates"),
            F.col("namesake").isNotNull().alias("exact_match"),
            "link.*",
        )
    )


def _candidates(queries: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the match count and lowest-id matching company for each set of ``wanted`` tokens.

    A match must contain every token, including the rarest. Blocking on that token therefore finds
    all candidates while avoiding join fan-out on common tokens such as "holding".
    """
    query_tokens = queries.withColumn("word", F.explode("wanted"))
    postings = companies.withColumn("word", F.explode_outer("words"))
    frequencies = count_by(postings, "word", name="frequency").join(
        query_tokens, "word", "left_semi"
    )
    rarest_tokens = materialize(
        join_summary(query_tokens, frequencies, ["word"], "left")
        .groupBy("wanted")
        .agg(F.min(F.struct("frequency", "word"))["word"].alias("word"))
    )
    return (
        postings.join(rarest_tokens, "word")
        .filter(F.size(F.array_except("wanted", "words")) == 0)
        .groupBy("wanted")
        .agg(F.count("*").alias("found"), F.min("company").alias("first"))
    )
