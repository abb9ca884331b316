"""Parameters of the ranking job, with the defaults the published job uses."""

from __future__ import annotations

from dataclasses import dataclass, field

# The six figures of a snapshot, in ranking order m1..m6: (JSON member name, column name).
FIGURES: tuple[tuple[str, str], ...] = (
    ("NewConfirmed", "new_confirmed"),
    ("TotalConfirmed", "total_confirmed"),
    ("NewDeaths", "new_deaths"),
    ("TotalDeaths", "total_deaths"),
    ("NewRecovered", "new_recovered"),
    ("TotalRecovered", "total_recovered"),
)
METRICS: tuple[str, ...] = tuple(col for _, col in FIGURES)
CUMULATIVE_METRICS: tuple[str, ...] = ("total_confirmed", "total_deaths", "total_recovered")

# The published report sentence; each %s takes one position, m1..m6 in order.
REPORT_TEMPLATE = (
    "Ranking Covid19 do Brasil no mundo: %so. em novos casos confirmados; %so. em "
    "total de casos confirmados; %so. em novas mortes; %so. em total de mortes; "
    "%so. em novos casos recuperados; %so. em total de casos recuperados."
)


@dataclass(frozen=True)
class RankingSettings:
    """Knobs of the ranking job.

    target: area name matched exactly (case-sensitive, untrimmed) to pick the ranked row.
    gap_ms: inactivity gap that closes an event-time session (rows exactly gap_ms apart stay
        together).
    grace_ms: how far behind stream time a row may arrive and still be accepted.
    sentinel_code: country code of heartbeat rows; a session whose first row carries it is
        not reported.
    bucket_seconds: width of the time buckets that split one snapshot key across tasks
        while sessions are cut (see operators.sessions). Any positive value gives the same
        sessions; it only trades task size against the size of the per-bucket summary.
    """

    target: str = "Brazil"
    gap_ms: int = 5000
    grace_ms: int = 5000
    sentinel_code: str = "XX"
    metrics: tuple[str, ...] = field(default=METRICS)
    template: str = REPORT_TEMPLATE
    bucket_seconds: int = 600


DEFAULT_SETTINGS = RankingSettings()
