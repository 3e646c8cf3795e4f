"""Finding licences by the Dice coefficient of word bigrams, with built-in functions only.

The passages of a text are its lines, its paragraphs, the whole of it, and each stretch that a
template would fill around one of its anchors: so many of its bigrams that no match can lack them
all. A text without any of those cannot match, and is not cut into passages at all.

A passage is compared with the templates of its anchors whose size allows a match. Notices for
different licences share most of their words, so a match must also have those that name its licence.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from firmlake.functions.expressions import index_range, let, quoted, running
from firmlake.llm.expressions import WORD_CHARACTERS, ngram_hashes, plain_words
from firmlake.llm.license_texts import TEMPLATES, UNKNOWN, LicenseTemplate
from firmlake.llm.staging import broadcast_or_salted_join, select_texts
from firmlake.operators.frames import literal_frame

_NEGATION_PATTERN = (
    r"((?:\bnot|\bcannot|\bnever|\bno longer|n['’]t)\W+(?:\w+ +)?"
    r"(?:licensed|released|distributed)\W+)under\b"
)


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_percent: int = 80,
) -> DataFrame:
    """The passages whose Dice coefficient with a template is at least ``min_percent``.

    A row has ``doc_id``, the ``start`` and ``end`` of the passage in words, ``license``,
    ``category``, ``dice`` and ``evidence``: the shared bigrams less those that only one side has.
    Of matches that overlap in more than their unmatched ends, the one with the most evidence stays;
    ties go to the last licence by name. A notice of a licence or version that has no template is
    ``Unknown``, and a denial such as "not licensed under" is no notice.

    Case, punctuation, comment markers and the spelling of "licence" make no difference. Null and
    empty texts match nothing, and long ones are searched whole. For null and repeated ids see
    ``one_per_id``. Other columns are ignored, and no rows give no rows.
    """
    columns = {
        "template": "int",
        "license": "string",
        "category": "string",
        "text": "string",
    }
    numbered = (
        (i, *each[:3], "|".join(each.names)) for i, each in enumerate(templates)
    )
    naming = f"transform(split(names, '[|]'), name -> {ngram_hashes(_words('name'), (0, 1))})"
    known = (
        literal_frame(docs.sparkSession, numbered, columns | {"names": "string"})
        .withColumn("naming", F.expr(f"array_distinct(flatten({naming}))"))
        .withColumn("words", F.expr(_words("text")))
        .withColumn("bigrams", F.expr(ngram_hashes("words", (0, 1))))
        .withColumn("template_size", F.size(F.array_distinct("bigrams")))
    )
    outlines = known.select(
        "template", "words", "bigrams", "naming", "template_size"
    ).collect()
    sizes = [outline.template_size for outline in outlines]
    if min(sizes, default=0) == 0:
        raise ValueError("there must be templates, each of at least two words")

    fits_any = _passes_size_filter(
        "size(passage.bigrams)", min(sizes), max(sizes), min_percent
    )
    passages = _extract_passages(outlines, min_percent)
    anchors = {
        outline.template: _select_anchors(outline, min_percent) for outline in outlines
    }
    any_anchor = _hashes(set().union(*anchors.values()))
    anchored = (
        select_texts(docs)
        .filter(_contains_anchor(outlines, min_percent))
        .selectExpr("doc_id", f"inline(filter({passages}, passage -> {fits_any}))")
        .withColumn("size", F.size("bigrams"))
        .withColumn(
            "anchor", F.expr(f"explode(array_intersect(bigrams, {any_anchor}))")
        )
    )
    by_template = ", ".join(
        f"{number}, {_hashes(own)}" for number, own in anchors.items()
    )
    index = known.selectExpr(
        *(
            "template",
            "license",
            "category",
            "template_size",
            "naming",
            "bigrams as wording",
        ),
        f"map({by_template})[template] as anchors",
    ).withColumn("anchor", F.explode("anchors"))
    index_bytes = sum(
        len(anchors[each.template]) * 32 * (8 + len(each.words)) for each in outlines
    )
    matches = (
        broadcast_or_salted_join(anchored, index, "anchor", index_bytes)
        .filter(
            _passes_size_filter("size", "template_size", "template_size", min_percent)
        )
        # A passage that holds several anchors of a template is compared with it once.
        .filter("anchor = get(array_intersect(anchors, bigrams), 0)")
        .filter("size(array_except(naming, bigrams)) = 0")
        .withColumn("common", F.array_intersect("bigrams", "wording"))
        .selectExpr(
            "*",
            "bigint(size(common)) as shared",
            "array_position(bigrams, common[0]) - 1 as head",
            "array_position(bigrams, element_at(common, -1)) - 1 as tail",
        )
        .filter(f"200 * shared >= {min_percent} * (size + template_size)")
        .withColumn("dice", F.expr("2 * shared / (size + template_size)"))
        .withColumn("evidence", F.expr("3 * shared - size - template_size"))
    )
    return _resolve_overlaps(matches)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_percent: int = 80,
) -> DataFrame:
    """One row per document, with all its :func:`license_matches` as ``matches``.

    ``license``, ``category`` and ``dice`` are those of the match with the most evidence, or null. A
    known licence goes before an unknown one.
    """
    is_known = F.col("license") != UNKNOWN
    found = (
        find_license_matches(docs, templates, min_percent)
        .groupBy("doc_id")
        .agg(
            F.max(F.struct(is_known, "evidence", "license", "category", "dice")).alias(
                "best"
            ),
            F.collect_list(
                F.struct("start", "end", "license", "category", "dice")
            ).alias("every"),
        )
    )
    return (
        select_texts(docs)
        .join(found, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "best.license",
            "best.category",
            "best.dice",
            "coalesce(sort_array(every), array()) as matches",
        )
    )


def _normalize_text(text: str) -> str:
    """A text in one case and spelling. A denial loses its "under", and so names no licence."""
    undenied = f"regexp_replace(plain, {quoted(_NEGATION_PATTERN)}, '$1beyond')"
    return let(
        rf"if(contains(plain, 'under') and plain rlike r'ed\W++under', {undenied}, plain)",
        plain=f"replace(replace(lower({text}), 'licence', 'license'), 'https:', 'http:')",
    )


def _words(text: str) -> str:
    return plain_words(_normalize_text(text))


def _hashes(bigrams: Iterable[int]) -> str:
    return f"array({', '.join(f'{bigram}L' for bigram in sorted(bigrams))})"


def _passes_size_filter(
    size: str, smallest: int | str, largest: int | str, percent: int
) -> str:
    """Whether a set could reach the threshold with some set of a size in the given range."""
    return (
        f"{200 - percent}L * {size} >= {percent}L * {smallest} "
        f"and {percent}L * {size} <= {200 - percent}L * {largest}"
    )


def _select_anchors(outline: Row, percent: int) -> list[int]:
    """Bigrams of a template of which no match can lack all.

    Those of the longest words are taken, since they are the rarest in other text: one of its names,
    or else one more than a match can lack.
    """
    least_shared = -(-percent * outline.template_size // (200 - percent))
    letters = {
        key: len(a + b) for key, (a, b) in zip(outline.bigrams, pairwise(outline.words))
    }
    rarest = sorted(letters, key=letters.get, reverse=True)
    named = [bigram for bigram in rarest if bigram in outline.naming]
    return named[:1] or rarest[: outline.template_size - least_shared + 1]


def _contains_anchor(outlines: list[Row], percent: int) -> str:
    """Whether ``text`` has any anchor. Each is first looked for by its longer word alone."""
    by_word = defaultdict(set)
    for outline in outlines:
        spelled = dict(zip(outline.bigrams, pairwise(outline.words)))
        for pair in map(spelled.get, _select_anchors(outline, percent)):
            by_word[max(pair, key=len)].add(f"[^{WORD_CHARACTERS}]++".join(pair))
    anchors = ", ".join(
        f"struct({quoted(word)} as word, {quoted('|'.join(sorted(patterns)))} as pattern)"
        for word, patterns in by_word.items()
    )
    occurs = "contains(normal, anchor.word) and normal rlike anchor.pattern"
    return let(
        f"exists(array({anchors}), anchor -> {occurs})", normal=_normalize_text("text")
    )


def _extract_passages(outlines: list[Row], percent: int) -> str:
    """The ``start``, ``end`` and distinct ``bigrams`` of each passage of ``text``."""
    reaches = defaultdict(set)
    for outline in outlines:
        anchors = {outline.bigrams[0], *_select_anchors(outline, percent)}
        for offset, bigram in enumerate(outline.bigrams):
            if bigram in anchors:
                reaches[f"{bigram}L"].add(
                    f"array({offset}, {len(outline.words) - offset})"
                )
    by_anchor = ", ".join(
        f"{key}, array({', '.join(sorted(reaches[key]))})" for key in reaches
    )

    # A range of words is packed into one number, since only numbers are made distinct by hashing.
    def packed(start: str, end: str) -> str:
        return f"shiftleft(bigint({start}), 32) + {end}"

    around = packed("greatest(i - reach[0], 0)", "least(i + reach[1], total)")
    ranges = f"""array_distinct(concat(
        transform(lines, (line, i) -> {packed("ends[i] - size(line)", "ends[i]")}),
        transform(breaks, (last, i) -> {packed("coalesce(get(breaks, i - 1), 0)", "last")}),
        array({packed("0", "total")}),
        flatten(transform(
            filter({index_range("size(pairs)")}, i -> pairs[i] in ({", ".join(reaches)})),
            i -> transform(map({by_anchor})[pairs[i]], reach -> {around})
        ))
    ))"""
    passage = let(
        """named_struct(
            'start', first,
            'end', last,
            'bigrams', array_distinct(slice(pairs, first + 1, greatest(last - first - 1, 0)))
        )""",
        first="int(shiftright(range, 32))",
        last="int(range & 4294967295)",
    )
    return let(
        f"transform({ranges}, range -> {passage})",
        lines=rf"transform(split({_normalize_text('text')}, '\n'), line -> {plain_words('line')})",
        ends=running("transform(lines, line -> size(line))", "a + b"),
        total="array_max(ends)",
        breaks="array_append(filter(ends, (last, i) -> size(lines[i]) = 0), total)",
        pairs=ngram_hashes("flatten(lines)", (0, 1)),
    )


def _resolve_overlaps(matches: DataFrame) -> DataFrame:
    """The matches, best first, that overlap none taken before. A dropped one displaces nothing."""
    match = """struct(
        evidence, license, category, dice, start, end,
        start + head as core_start, end - (size - 1 - tail) as core_end
    )"""
    overlaps = "other.core_start < next.core_end and next.core_start < other.core_end"
    winners = f"""aggregate(
        ranked,
        slice(ranked, 1, 0),
        (taken, next) -> if(exists(taken, other -> {overlaps}), taken, concat(taken, array(next)))
    )"""
    in_order = Window.partitionBy("doc_id").orderBy("start", "end", "template")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matches.withColumn("apart", F.col("start") >= reached)
        .withColumn("place", F.count_if("apart").over(in_order))
        .groupBy("doc_id", "place")
        .agg(F.expr(f"sort_array(collect_list({match}), false) as ranked"))
        .selectExpr("doc_id", f"inline({winners})")
        .drop("core_start", "core_end")
    )
