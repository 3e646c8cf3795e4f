"""Load the downloaded exchange-rate files."""

from pyspark.sql import DataFrame

from firmlake.jobs.common import get_date_range
from firmlake.operators.merge import drop_superseded
from firmlake.operators.rates import get_daily_rates, parse_rate_files
from firmlake.store.journal import RunResult
from firmlake.store.scratch import materialize, scratch_scope
from firmlake.store.store import Store
from firmlake.tables import FX_RATES


@scratch_scope()
def load_fx_rates(store: Store, files: DataFrame) -> None:
    """Upsert the rates from all valid files in a single merge and log one run per file.

    Dates not covered by any file are retained, and an older file never overwrites a newer rate.
    """
    with store.journal.run("fx_rates") as results:
        parsed = materialize(parse_rate_files(files))
        rates = get_daily_rates(parsed)
        existing = store.read(FX_RATES)
        store.merge(
            FX_RATES, drop_superseded(rates, existing, FX_RATES.key, ["fetched_at"])
        )
        date_range = get_date_range(store, FX_RATES)
        file_stats = parsed.selectExpr(
            "fetched_at", "file_id", "problem", "size(rates) as lines"
        )
        for file in sorted(file_stats.collect()):
            outcome = ("failed", 0, 1) if file.problem else ("ok", file.lines, 0)
            details = {"file_id": file.file_id, "error": file.problem}
            results.append(RunResult(*outcome, **date_range, details=details))
