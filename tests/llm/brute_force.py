"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise, product


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_text_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def _passes_luhn(digits: str) -> bool:
    doubled = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in doubled) % 10 == 0


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and _passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def find_near_duplicate_groups(
    texts: dict[int, str | None],
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and the minimum id in its near-duplicate group."""
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").encode().lower().decode())
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {doc_id: (len(shingles[doc_id]), min(groups[doc_id])) for doc_id in texts}


def exact_repeats(
    texts: dict[int, str | None], min_bytes: int, keep_first: bool
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed byte ranges and the remaining bytes for each document."""
    encoded = {doc_id: (texts[doc_id] or "").encode() for doc_id in sorted(texts)}
    positions = defaultdict(list)
    for doc_id, text in encoded.items():
        for start in range(len(text) - min_bytes + 1):
            positions[text[start : start + min_bytes]].append((doc_id, start))
    removal_masks = {doc_id: bytearray(len(text)) for doc_id, text in encoded.items()}
    for occurrences in positions.values():
        if len(occurrences) > 1:
            for doc_id, start in occurrences[keep_first:]:
                removal_masks[doc_id][start : start + min_bytes] = b"\1" * min_bytes
    return {
        doc_id: (
            [match.span() for match in re.finditer(b"\1+", mask)],
            bytes(
                byte
                for byte, is_removed in zip(encoded[doc_id], mask)
                if not is_removed
            ),
        )
        for doc_id, mask in removal_masks.items()
    }


def deduplicate_conversations(turns: list[tuple]) -> dict[int, int]:
    """Return the copy count of each retained conversation, given (id, turn, role, text) rows."""
    chats = {
        conv_id: tuple(turn[2:] for turn in conv_turns)
        for conv_id, conv_turns in groupby(sorted(set(turns)), key=lambda turn: turn[0])
    }
    prefixes = {chat[:length] for chat in chats.values() for length in range(len(chat))}
    min_ids = {chat: conv_id for conv_id, chat in reversed(chats.items())}
    return {
        min_ids[chat]: n
        for chat, n in Counter(chats.values()).items()
        if chat not in prefixes
    }


def edit_distance(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def has_passage(words: list, source: list, min_words: int, min_identity: float) -> bool:
    """Return whether any word span fuzzy-matches a source span with the same first and last word."""
    for start, source_start in product(
        range(len(words) - min_words + 1), range(len(source))
    ):
        if words[start] != source[source_start]:
            continue
        suffix = source[source_start:]
        row = list(range(len(suffix) + 1))
        for length, word in enumerate(words[start:], 1):
            prev_row, row = row, [length]
            max_edits = (
                round((1 - min_identity) * length, 9) if length >= min_words else -1
            )
            for j, source_word in enumerate(suffix):
                if word == source_word and prev_row[j] <= max_edits:
                    return True
                row.append(
                    min(
                        prev_row[j] + (word != source_word),
                        prev_row[j + 1] + 1,
                        row[j] + 1,
                    )
                )
    return False


def leaks(words: list, items: list[list], masks: tuple, tolerances: tuple) -> bool:
    """Return whether a seed mask matches any item at any offset, in a window within tolerance."""
    for item in items:
        matches_by_offset = defaultdict(set)
        for (i, a), (j, b) in product(enumerate(words), enumerate(item)):
            if a == b:
                matches_by_offset[i - j].add(i)
        for matches, mask, (window_size, max_errors) in product(
            matches_by_offset.values(), masks, tolerances
        ):
            min_matches = (
                (window_size - max_errors) * min(len(item), window_size) / window_size
            )
            for pos in matches:
                if all(pos + i in matches for i, bit in enumerate(mask) if bit == "1"):
                    windows = (
                        range(pos - i, pos - i + window_size)
                        for i in range(window_size)
                    )
                    if any(
                        len(matches.intersection(window)) >= min_matches
                        for window in windows
                    ):
                        return True
    return False


def detect_license(text: str, templates: tuple) -> str | None:
    """Return the best-scoring licence across all lines and template-length sliding windows."""

    def to_bigrams(passage: str) -> list[tuple[str, str]]:
        return list(pairwise(re.findall(r"[^\W_]+", passage.lower())))

    text_bigrams = to_bigrams(text)
    line_bigrams = list(map(to_bigrams, text.split("\n")))
    candidates = []
    distinct_bigrams = set(text_bigrams)
    for template in templates:
        template_bigrams, name_bigrams = to_bigrams(template.text), {
            b for name in template.names for b in to_bigrams(name)
        }
        if name_bigrams <= distinct_bigrams and 3 * len(
            distinct_bigrams & set(template_bigrams)
        ) >= 2 * len(set(template_bigrams)):
            windows = (
                text_bigrams[i : i + len(template_bigrams)]
                for i in range(len(text_bigrams))
            )
            for passage in map(set, [*line_bigrams, *windows]):
                overlap = len(passage & set(template_bigrams))
                total_size = len(passage) + len(set(template_bigrams))
                if name_bigrams <= passage and 2 * overlap >= 0.8 * total_size:
                    candidates.append((3 * overlap - total_size, template.license))
    return max(candidates)[1] if candidates else None
