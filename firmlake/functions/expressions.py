"""Helpers for building Spark SQL array expressions.

Expressions are built as SQL strings, which need only one JVM call however deeply the lambdas nest.
"""


def quoted(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(body: str, /, **bindings: str) -> str:
    """Wrap ``body`` in variable bindings, each evaluated once even if used in a loop.

    A binding may reference earlier bindings.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def index_range(count: str) -> str:
    """Return SQL for an array of integers from 0 to ``count`` (exclusive)."""
    return f"if({count} > 0, sequence(0, {count} - 1), array())"


def running(array_expr: str, combine_expr: str) -> str:
    """Return SQL for an inclusive prefix scan, using an associative expression in ``a`` and ``b``.

    Appending to an array copies it, so this uses a Hillis-Steele scan: log n passes, doubling the
    offset on each pass.
    """
    step = f"if(i < shiftleft(1, sweep), b, {let(combine_expr, a='so_far[i - shiftleft(1, sweep)]')})"
    passes = index_range("int(ceil(log2(size(terms))))")
    return let(
        f"aggregate({passes}, terms, (so_far, sweep) -> transform(so_far, (b, i) -> {step}))",
        terms=array_expr,
    )
