"""Detect and redact personally identifiable information (PII) using only built-in Spark functions.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words raise
or lower their score. Rows are processed independently, so no shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.expressions import let, quoted, running

_CHARS_BEFORE, _CHARS_AFTER = 40, 16
_CONTEXT_SCORE_BOOST = 30

# Weights for the two check digits of a Norwegian national identity number.
_IDENTITY_WEIGHTS = (3, 7, 6, 1, 8, 9, 4, 5, 2, 1, 0), (5, 4, 3, 2, 7, 6, 5, 4, 3, 2, 1)

# Country codes grouped by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Access key prefixes of widely used services.
_KEY_PREFIX = "AKIA|AIza|gh[oprsu]_|github_pat_|glpat-|[rs]k_live_|xox[abp]-"


def _iban_pattern() -> str:
    """Build the IBAN regex, using known country lengths to exclude trailing amounts or codes."""
    country_patterns = "|".join(
        rf"(?:{countries.replace(' ', '|')})..(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    fallback_pattern = "....(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)"
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})\b(?:{country_patterns}|{fallback_pattern})\b"


def _digit_sum(digits: str, term: str) -> str:
    """Build SQL that sums ``term`` over each digit ``d`` and its index ``k``."""
    terms = f"transform(cast(split({digits}, '') as array<int>), (d, k) -> {term})"
    return f"aggregate({terms}, 0, (total, term) -> total + term)"


# Validators: SQL predicates on a ``candidate`` and its ``digits``.
LUHN = (
    _digit_sum("reverse(digits)", "if(k % 2 = 0, d, if(d > 4, 2 * d - 9, 2 * d))")
    + " % 10 = 0"
)
MOD_97 = """aggregate(
    transform(
        split(replace(substr(candidate, 5) || left(candidate, 4), ' '), ''),
        symbol -> int(conv(symbol, 36, 10))
    ),
    0,
    (remainder, n) -> (remainder * if(n < 10, 10, 100) + n) % 97
) = 1"""
MOD_11 = " and ".join(
    _digit_sum("digits", f"d * array{weights}[k]") + " % 11 = 0"
    for weights in _IDENTITY_WEIGHTS
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``pattern`` finds leftmost, non-overlapping candidates and only runs on texts that match the
    cheaper prefilter regex ``needs``. ``confirm`` is a SQL predicate on the ``candidate`` and its
    ``digits``. A valid candidate gets a base ``score`` out of 100, plus 30 if a ``supporting``
    word is nearby and minus 30 if a ``contrary`` word is nearby.
    """

    kind: str
    pattern: str
    score: int
    confirm: str = "true"
    supporting: tuple[str, ...] = ()
    contrary: tuple[str, ...] = ()
    needs: str = "[0-9]"


_PHONE_WORDS = (
    "phone",
    "tel",
    "mobile",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_CARD_WORDS = ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta")
_PRODUCT_ID_WORDS = ("order", "invoice", "tracking", "serial", "isbn", "sku")
# A card number, either without separators or in its standard printed grouping.
_FORMATTED_CARD_PATTERN = (
    "[3-6][0-9]{3}(?:[0-9]{11,12}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})"
)
_YEAR = "(19|20)[0-9]{2}"
_DAY_AND_MONTH = "[0-3]?[0-9][.-][0-3]?[0-9]"
# A date, optionally followed by a time.
_DATE_PATTERN = (
    f"^({_YEAR}[.-]{_DAY_AND_MONTH}|{_DAY_AND_MONTH}[.-]{_YEAR})([.]? [0-9.]{{1,5}})?$"
)
_KEY_LABEL = "[A-Z ]{1,20}PRIVATE KEY(?: BLOCK)?-----"

# Possessive quantifiers and lookbehinds keep matching linear and avoid JVM stack overflows on long
# runs of letters or digits. They do not change what is matched.
BASE_PII_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=90,
        supporting=("mail", "email", "contact", "kontakt", "courriel", "correo"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        score=80,
        confirm="forall(split(candidate, '[.]'), part -> try_cast(part as int) <= 255)",
        supporting=("ip", "host", "server", "client"),
        contrary=("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        score=80,
        confirm=f"length(digits) between 14 and 19 and {LUHN}",
        supporting=_CARD_WORDS,
        contrary=_PRODUCT_ID_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        score=80,
        confirm="length(digits) between 10 and 15",
        supporting=_PHONE_WORDS,
        contrary=_PRODUCT_ID_WORDS,
    ),
)

PII_RECOGNIZERS = (
    *BASE_PII_RECOGNIZERS,
    Recognizer(
        "unicode_email",
        r"(?<![\p{L}\p{M}0-9._%+-])[\p{L}\p{M}0-9._%+-]++@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++)++",
        score=90,
        confirm="octet_length(candidate) > length(candidate) and instr(candidate, '@') <= 65",
        needs="@",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\p{L}0-9])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){1,7}+(?![\p{L}0-9])",
        score=70,
        confirm="""length(digits) > 2 and if(
            contains(candidate, '::'),
            regexp_count(candidate, '::') = 1,
            regexp_count(candidate, ':') = 7
        )""",
        supporting=("ip", "ipv6", "host", "server", "client"),
        needs=":[0-9A-Fa-f]{0,4}:",
    ),
    # The base pattern merges a card with an adjacent expiry date or card into one long number.
    Recognizer(
        "listed_card",
        f"(?<=[0-9][ -]){_FORMATTED_CARD_PATTERN}(?![0-9])|(?<![0-9]){_FORMATTED_CARD_PATTERN}(?=[ -][0-9])",
        score=60,
        confirm=LUHN,
        supporting=_CARD_WORDS,
        contrary=_PRODUCT_ID_WORDS,
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        score=80,
        confirm=f"length(replace(candidate, ' ')) between 15 and 34 and {MOD_97}",
        supporting=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "national_id",
        r"(?<![0-9])[0-7][0-9][01][0-9]{3} ?[0-9]{5}(?![0-9])",
        score=60,
        confirm=MOD_11,
        supporting=("fødselsnummer", "personnummer", "fnr", "identity"),
        contrary=_PRODUCT_ID_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=40,
        confirm="candidate not rlike '^(000|666|9)|-00-|-0000'",
        supporting=("ssn", "ssns", "social security"),
        contrary=_PRODUCT_ID_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+().-])(?<![0-9)] )\(?[0-9](?:[\x20().-]{0,2}[0-9])++",
        score=30,
        # Consecutive phone numbers are matched as a single candidate.
        confirm=f"""candidate not rlike '{_DATE_PATTERN}' and (
            length(digits) between 7 and 12 or length(digits) >= 14 and contains(candidate, ' ')
        )""",
        supporting=_PHONE_WORDS,
        contrary=_PRODUCT_ID_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        score=30,
        confirm="digits <> '' and candidate rlike '[A-Za-z]'",
        supporting=("token", "secret", "key", "apikey", "password", "bearer"),
        contrary=("commit", "checksum", "public"),
    ),
    Recognizer(
        "access_key",
        f"(?<![A-Za-z0-9_-])(?:{_KEY_PREFIX})[A-Za-z0-9_-]{{16,}}+",
        score=80,
        needs=_KEY_PREFIX,
    ),
    Recognizer(
        "private_key",
        f"-----BEGIN{_KEY_LABEL}(?:[^-]++|-(?!----))++-----END{_KEY_LABEL}",
        score=100,
        needs="PRIVATE KEY",
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = PII_RECOGNIZERS,
    min_score: int = 50,
) -> DataFrame:
    """Return each row's ``doc_id`` and its validated PII ``spans`` scoring at least ``min_score``.

    Each span has a ``kind``, a ``score``, ``start`` and exclusive ``end`` offsets in code points,
    and the equivalent UTF-8 byte offsets. Spans are sorted by start, then by recognizer. Spans of
    different kinds may overlap.

    Rows are processed independently, so duplicate rows and null ids are preserved. Null and empty
    texts have no spans, and long texts are not truncated. Other columns are ignored, and empty
    input produces empty output.
    """
    return docs.selectExpr("doc_id", f"{_spans(recognizers, min_score)} as spans")


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = PII_RECOGNIZERS,
    min_score: int = 50,
) -> DataFrame:
    """Replace each span that :func:`find_pii` detects in ``text`` with a ``[KIND]`` placeholder.

    Overlapping spans are merged and take the first span's kind. Null texts and other columns are
    unchanged.
    """
    prev_end = "coalesce(get(reached, i - 1), 0)"
    segments_sql = f"""transform(spans, (span, i) -> if(
        span.byte_start < {prev_end},
        '',
        string(substr(utf8, {prev_end} + 1, span.byte_start - {prev_end}))
            || '[' || upper(span.kind) || ']'
    ))"""
    # Slice by byte offset to avoid rescanning the preceding characters for every span.
    redacted = let(
        f"array_join({segments_sql}, '') || string(substr(utf8, array_max(reached) + 1))",
        utf8="binary(text)",
        reached=running("spans.byte_end", "greatest(a, b)"),
    )
    text_sql = let(
        f"if(size(spans) = 0, text, {redacted})", spans=_spans(recognizers, min_score)
    )
    return docs.withColumn("text", F.expr(text_sql))


def _spans(recognizers: Sequence[Recognizer], min_score: int) -> str:
    exprs_by_prefilter = defaultdict(list)
    for rank, recognizer in enumerate(recognizers):
        exprs_by_prefilter[recognizer.needs].append(
            _scored_candidates_sql(recognizer, rank)
        )
    candidates_sql = ", ".join(
        f"if(text rlike {quoted(prefilter)}, concat({', '.join(exprs)}), array())"
        for prefilter, exprs in exprs_by_prefilter.items()
    )
    return f"sort_array(filter(concat({candidates_sql}), span -> span.score >= {min_score}))"


def _scored_candidates_sql(recognizer: Recognizer, rank: int) -> str:
    """Build SQL for all of a recognizer's matches. Those that fail validation get a null score."""
    is_valid = let(recognizer.confirm, digits="regexp_replace(candidate, '[^0-9]', '')")
    spans_sql = f"""transform(found, (candidate, i) -> named_struct(
        'start', ends[i] - length(candidate),
        'rank', {rank},
        'end', ends[i],
        'kind', {quoted(recognizer.kind)},
        'score', if({is_valid}, {_match_score_sql(recognizer)}, null),
        'byte_start', byte_ends[i] - octet_length(candidate),
        'byte_end', byte_ends[i]
    ))"""
    # Spark does not return match offsets, so sum the lengths of the alternating gaps and matches.
    with_offsets_sql = let(
        spans_sql,
        gaps=f"split(text, {quoted(recognizer.pattern)})",
        ends=running("transform(found, (one, i) -> length(gaps[i] || one))", "a + b"),
        byte_ends=running(
            "transform(found, (one, i) -> octet_length(gaps[i] || one))", "a + b"
        ),
    )
    matches_sql = f"regexp_extract_all(text, {quoted(recognizer.pattern)}, 0)"
    return let(f"if(size(found) = 0, array(), {with_offsets_sql})", found=matches_sql)


def _match_score_sql(recognizer: Recognizer) -> str:
    """Build SQL to score the match after gap ``i``. Context skips earlier matches in a list."""
    before = ", ".join(
        f"right(get(gaps, i - {lag}), {_CHARS_BEFORE})" for lag in (2, 1, 0)
    )
    after = f"left(gaps[i + 1], {_CHARS_AFTER})"
    score = str(recognizer.score)
    for words, sign in ((recognizer.supporting, "+"), (recognizer.contrary, "-")):
        if words:
            pattern = rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"
            score += f" {sign} if(context rlike {quoted(pattern)}, {_CONTEXT_SCORE_BOOST}, 0)"
    context = f"right(concat_ws(' ', {before}), {_CHARS_BEFORE}) || ' ' || {after}"
    return let(f"least({score}, 100)", context=context)
