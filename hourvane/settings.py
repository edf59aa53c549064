"""Per-environment settings and the warehouse directory layout."""

import tomllib
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import quote

DEFAULT_SETTINGS_FILE = Path(__file__).parent / "conf" / "settings.toml"


@dataclass(frozen=True)
class SqlReport:
    """A Spark SQL file and the partition columns of its output."""

    file: Path
    partition_by: list[str]


@dataclass(frozen=True)
class Settings:
    """Job configuration for one environment."""

    landing_table: str
    landing_grain: str
    endpoint: str
    service_key_variable: str
    concurrent_requests: int
    attributes_file: Path
    key_file: Path
    reports: dict[str, SqlReport]
    state_partitions: int = 200


def load_settings(
    environment: str = "dev", file: Path = DEFAULT_SETTINGS_FILE
) -> Settings:
    """Read one environment's settings from a TOML file."""
    config = tomllib.loads(file.read_text(encoding="utf-8"))
    environments = config["environments"]
    if environment not in environments:
        raise ValueError(
            f"unknown environment {environment!r}; {file} has {sorted(environments)}"
        )
    return Settings(
        **environments[environment],
        attributes_file=file.parent / config["landing"]["attributes_file"],
        key_file=file.parent / config["landing"]["key_file"],
        reports={
            name: SqlReport(
                file.parent / report["file"], report.get("partition_by", [])
            )
            for name, report in config.get("reports", {}).items()
        },
    )


@dataclass(frozen=True)
class Warehouse:
    """Directory layout for an environment's landing table, raw responses, quarantine and reports."""

    root: str
    settings: Settings

    @property
    def landing(self) -> str:
        """The path to the landing table."""
        return f"{self.root}/{self.settings.landing_table}"

    def answers(self, job_id: str) -> str:
        """Return the path to a job's raw API responses."""
        return f"{self.root}/answers/job_id={quote(job_id, safe='')}"

    def lookups(self, job_id: str) -> str:
        """Return the path to a job's lookup results."""
        return f"{self.root}/lookups/job_id={quote(job_id, safe='')}"

    def quarantine(self, kind: str, job_id: str) -> str:
        """Return a job's quarantine path for one kind of rejected input."""
        return f"{self.root}/quarantine/{kind}/job_id={quote(job_id, safe='')}"

    def report(self, name: str) -> str:
        """Return the path to a published report."""
        return f"{self.root}/reports/{name}"
