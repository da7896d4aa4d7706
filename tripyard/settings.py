"""Business rules of the trip and fleet warehouse, kept in one place.

Every job reads its thresholds from a ``Rules`` object so that a reporting
team can change a rule once and see every mart follow.  The defaults are the
rules the warehouse is run with.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Rules:
    # Reporting window, half-open: [report_start, report_end).
    report_start: dt.datetime = dt.datetime(2024, 1, 1)
    report_end: dt.datetime = dt.datetime(2024, 7, 1)
    # Trip plausibility.
    max_plausible_mph: float = 80.0
    min_plausible_trip_seconds: int = 30
    # Residual above this magnitude (dollars) marks a total that does not add up.
    residual_tolerance: float = 0.01
    # Open end of a Type 2 validity range.
    open_end_date: dt.date = dt.date(2099, 12, 31)
    # Tenure and vehicle age are measured at these points.
    tenure_as_of: dt.date = dt.date(2024, 7, 1)
    vehicle_age_base_year: int = 2024
    # Origin-destination pairs below this count are not reported.
    od_min_trips: int = 25
    # Drivers with fewer online hours are flagged in the scorecard (still ranked).
    ranking_floor_hours: float = 40.0
    # A weekly lease is charged over this many shifts.
    shifts_per_lease_week: int = 6
    # Calendar span of the trip feeds; pickups outside it are stray dates.
    calendar_start: dt.date = dt.date(2023, 12, 27)
    calendar_end: dt.date = dt.date(2024, 7, 3)
    holidays: tuple = field(default_factory=tuple)  # (date, name, class) triples
    # Freshness thresholds for landed feeds, in hours.
    freshness_warn_hours: float = 36.0
    freshness_error_hours: float = 72.0
    # Tolerated count of negative status intervals.
    negative_interval_limit: int = 5000
    # Time-budget slack: on-trip + available + break may exceed online by this many seconds.
    time_budget_slack_seconds: int = 60
    # Fleet trip sample: salt, share in percent and bucket count.
    fleet_sample_salt: str = "fleet"
    fleet_sample_pct: int = 6
    fleet_sample_buckets: int = 420
    # Sessions: a gap longer than this (seconds) starts a new work session.
    session_gap_seconds: int = 5 * 3600
    session_pad_before_minutes: int = 15
    session_pad_after_minutes: int = 10
    # Derived status events.
    dispatch_lead_minutes: int = 3
    break_after_gap_minutes: int = 25


DEFAULT_RULES = Rules()

# Status codes of the driver status log.
STATUS_CODES = ("LOGIN", "AVAILABLE", "DISPATCHED", "ON_TRIP", "BREAK", "LOGOUT")
ENGAGEMENT_TYPES = ("owner_operator", "lease_daily", "lease_weekly")
ACCEPTED_RATE_CODES = (1, 2, 3, 4, 5, 6)
# Rate codes of the rate plan, the code for unknown rates included, and the trip feeds.
RATE_CODES = (*ACCEPTED_RATE_CODES, 99)
SERVICE_TYPES = ("yellow", "green")
# Borough labels that mean "not a real borough".
UNRESOLVED_BOROUGHS = ("Unknown", "N/A")
LOW_EMISSION_FUELS = ("hybrid", "electric")

# Daypart by pickup hour: code and the hours it covers (hour 23 wraps into LATE).
DAYPARTS = (
    ("LATE", (23, 0, 1, 2, 3, 4)),
    ("EARLY", (5, 6)),
    ("AMPEAK", (7, 8, 9)),
    ("MID", (10, 11, 12, 13, 14, 15)),
    ("PMPEAK", (16, 17, 18, 19)),
    ("EVE", (20, 21, 22)),
)
# Peak hours (note hour 6 is peak although it belongs to EARLY).
PEAK_HOURS = (6, 7, 8, 9, 16, 17, 18, 19)

# Half-open bands [min, max): (order, min, max).
DISTANCE_BANDS = (
    (1, 0, 1),
    (2, 1, 3),
    (3, 3, 6),
    (4, 6, 12),
    (5, 12, 20),
    (6, 20, 9999),
)
DURATION_BANDS = (
    (1, 0, 5),
    (2, 5, 15),
    (3, 15, 30),
    (4, 30, 60),
    (5, 60, 99999),
)
FARE_BANDS = (
    (1, 0, 10),
    (2, 10, 25),
    (3, 25, 50),
    (4, 50, 80),
    (5, 80, 999999),
)
