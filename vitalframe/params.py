"""Clinical thresholds, channel aliases and column lists shared by every job.

All values are plain parameters so a site can change a rule without touching
the operators. The defaults encode the rules of the monitoring programme:
hypoxemia below 90 % SpO2, tachypnea above 24 breaths/min, a 72 h horizon per
record, and so on.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Canonical vital column -> monitor channel labels that feed it, in priority
# order (the first label present and non-missing wins). Labels are
# case-sensitive: 'SPO2' and 'Resp' are not aliases of anything.
CHANNEL_ALIASES: dict[str, tuple[str, ...]] = {
    "heart_rate": ("HR", "PULSE"),
    "spo2": ("SpO2", "SAO2"),
    "respiratory_rate": ("RESP", "RR"),
    "mean_arterial_pressure": ("ABPm",),
    "systolic_bp": ("ABPs",),
    "diastolic_bp": ("ABPd",),
    "systolic_bp_noninvasive": ("NBPs",),
    "diastolic_bp_noninvasive": ("NBPd",),
    "peep": ("PEEP",),
    "tidal_volume": ("TIDAL VOL",),
}

# Column order of the standardised sample table.
STANDARD_COLUMNS: tuple[str, ...] = (
    "heart_rate",
    "spo2",
    "respiratory_rate",
    "mean_arterial_pressure",
    "systolic_bp",
    "diastolic_bp",
    "systolic_bp_noninvasive",
    "diastolic_bp_noninvasive",
    "peep",
    "tidal_volume",
)

# Ordered keep-list of the saved vitals table.
VITALS_COLUMNS: tuple[str, ...] = (
    "subject_id",
    "record_id",
    "record_name",
    "hours",
    "minutes",
    "heart_rate",
    "respiratory_rate",
    "spo2",
    "systolic_bp",
    "diastolic_bp",
    "mean_arterial_pressure",
    "hypoxemia",
    "tachypnea",
    "spo2_variability",
    "ventilation_type",
)

INVASIVE = "INVASIVE_VENT"
NON_INVASIVE = "NON_INVASIVE"

# Quality classes of the star model: key, flag, valid for analysis.
QUALITY_CLASSES: tuple[tuple[int, str, bool], ...] = (
    (1, "Valid", True),
    (2, "Out_of_range", False),
    (3, "Suspicious", False),
)

# Patient measures used by the correlation panel, in display order.
CORRELATION_VARIABLES: tuple[str, ...] = (
    "spo2_mean",
    "spo2_std",
    "respiratory_rate_mean",
    "heart_rate_mean",
    "hypoxemia_rate",
    "monitoring_hours",
)


@dataclass(frozen=True)
class Thresholds:
    """Rules of the monitoring programme, in the units of the monitor channels."""

    max_hours: float = 72.0
    sample_minutes: int = 1
    hypoxemia_below: float = 90.0
    spo2_target: float = 92.0
    tachypnea_above: float = 24.0
    bradypnea_below: float = 12.0
    spo2_valid_low: float = 70.0
    spo2_valid_high: float = 100.0
    hr_valid_low: float = 30.0
    hr_valid_high: float = 200.0
    rr_valid_low: float = 5.0
    rr_valid_high: float = 50.0
    suspicious_rr_above: float = 45.0
    z_threshold: float = 3.0
    rolling_rows: int = 10
    completeness_target_pct: float = 95.0
    out_of_range_tolerance_pct: float = 5.0
    subject_cap: int = 50
    alpha: float = 0.05
    day_shift_start: int = 7
    day_shift_end: int = 19
    # Risk bands on the minutes-per-hour hypoxemia rate: (-1, 10], (10, 30], (30, 100].
    risk_cuts: tuple[float, float, float, float] = (-1.0, 10.0, 30.0, 100.0)
    max_age: float = 120.0
    late_after_seconds: float = 3600.0
    aliases: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(CHANNEL_ALIASES))

    @property
    def max_minutes(self) -> int:
        return int(self.max_hours * 60 // self.sample_minutes)


DEFAULT = Thresholds()
