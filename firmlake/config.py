"""Job settings, loaded from a TOML file."""

import tomllib
from dataclasses import dataclass
from pathlib import Path

from firmlake.errors import JobError


@dataclass(frozen=True)
class SampleRule:
    """Sampling rule for one stratum. Bounds are inclusive; omit the quota to select all matches."""

    name: str
    legal_form: str
    min_employees: int | None = None
    max_employees: int | None = None
    quota: int | None = None

    def __post_init__(self) -> None:
        if self.quota is not None and self.quota < 0:
            raise ValueError(f"sample rule {self.name!r} has a negative quota")


# Default sample: all public limited companies, plus private ones stratified by employee count.
DEFAULT_SAMPLE_RULES = (
    SampleRule("asa-alle", "ASA"),
    SampleRule("as-250plus", "AS", min_employees=250, quota=385),
    SampleRule("as-50-249", "AS", min_employees=50, max_employees=249, quota=400),
    SampleRule("as-10-49", "AS", min_employees=10, max_employees=49, quota=400),
    SampleRule("as-1-9", "AS", min_employees=1, max_employees=9, quota=300),
    SampleRule("as-0", "AS", max_employees=0, quota=300),
)

DEFAULT_FRESH_DAYS = 30
DEFAULT_COMPANY_BUCKETS = 16


@dataclass(frozen=True)
class Settings:
    """Job settings: storage paths, response freshness window, sampling rules and bucket count."""

    store: str | None = None
    landing: str | None = None
    fresh_days: int = DEFAULT_FRESH_DAYS
    sample_rules: tuple[SampleRule, ...] = DEFAULT_SAMPLE_RULES
    company_buckets: int = DEFAULT_COMPANY_BUCKETS

    def __post_init__(self) -> None:
        if self.company_buckets < 1:
            raise ValueError("company_buckets must be at least 1")

    @classmethod
    def from_toml(cls, path: str | Path) -> "Settings":
        """Read a settings file. Omitted keys keep their defaults and unknown keys are an error."""
        try:
            values = tomllib.loads(Path(path).read_text(encoding="utf-8"))
            if "sample_rules" in values:
                values["sample_rules"] = tuple(
                    SampleRule(**r) for r in values["sample_rules"]
                )
            return cls(**values)
        except (OSError, TypeError, ValueError) as error:
            raise JobError(f"cannot use the settings in {path}: {error}") from error
