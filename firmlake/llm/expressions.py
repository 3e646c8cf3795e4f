"""Spark SQL expressions for tokenization and n-gram hashing, used by JVM-only operators."""

from collections.abc import Sequence

from firmlake.functions.expressions import index_range, let

# Body of a regex character class matching word characters: letters, combining marks and digits.
WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
# Unicode blocks for Thai, Lao, Myanmar, Khmer, Japanese kana and Han characters.
_UNSPACED_SCRIPT_CHARACTERS = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)


def plain_words(text: str) -> str:
    """Build SQL that splits text into lowercase alphanumeric tokens. Null gives an empty array."""
    return (
        f"regexp_extract_all(lower(coalesce({text}, '')), r'[{WORD_CHARACTERS}]+', 0)"
    )


def split_words(text: str) -> str:
    """Like :func:`plain_words`, but tokenize scripts written without spaces by character."""
    spaced_text = f"regexp_replace({text}, r'[{_UNSPACED_SCRIPT_CHARACTERS}]', ' $0 ')"
    # Precheck a single enclosing range, which is faster than testing each Unicode block.
    return plain_words(
        rf"if({text} rlike r'[\x{{0E00}}-\x{{3FFFF}}]', {spaced_text}, {text})"
    )


def ngram_hash(word_template: str, offsets: Sequence[int]) -> str:
    """Build SQL that hashes the offsets and the words at those offsets.

    ``word_template`` must contain a ``{}`` placeholder for the offset.
    """
    offset_mask = sum(1 << offset for offset in offsets)
    return f"xxhash64({offset_mask}, {', '.join(map(word_template.format, offsets))})"


def ngram_hashes(words: str, offsets: Sequence[int]) -> str:
    """Build SQL that hashes the n-gram at each position where all ``offsets`` are in bounds."""
    hash_expr = ngram_hash("tokens[i + {}]", offsets)
    positions = index_range(f"size(tokens) - {max(offsets)}")
    return let(f"transform({positions}, i -> {hash_expr})", tokens=words)
