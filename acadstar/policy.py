"""Academic policy: grade bands, weights, thresholds and labels.

Every operator takes a :class:`Policy`, so a deployment can change label text
(for example to Vietnamese) or a threshold without touching the jobs. The
defaults are the university rules the warehouse was built for.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

D = Decimal

# Score (0-10) to letter and 4-point value, lower bound inclusive, highest first.
GRADE_BANDS = (
    (D("9.50"), "A+", D("4.0")),
    (D("8.50"), "A", D("3.7")),
    (D("8.00"), "B+", D("3.5")),
    (D("7.00"), "B", D("3.0")),
    (D("6.50"), "C+", D("2.5")),
    (D("5.50"), "C", D("2.0")),
    (D("5.00"), "D+", D("1.5")),
    (D("4.00"), "D", D("1.0")),
)

# Weights of the four score parts in a computed total: attendance, homework, midterm, final.
SCORE_WEIGHTS = (D("0.1"), D("0.1"), D("0.2"), D("0.6"))

# Conduct score bands used to fill a missing label (lower bound inclusive).
CONDUCT_BANDS = ((90, "excellent"), (80, "good"), (65, "fair"), (50, "average"))

# The six-band conduct scale used when auditing labels.
CONDUCT_AUDIT_BANDS = ((90, "excellent"), (80, "good"), (65, "fair"), (50, "average"), (35, "weak"))

# GPA (4-point) standing bands; degree classes use the same bounds.
STANDING_BANDS = ((D("3.6"), "excellent"), (D("3.2"), "very_good"), (D("2.5"), "good"), (D("2.0"), "average"))

# Fixed programme sizes (credits) per major used by the degree-downgrade report.
PROGRAM_SIZES = (("CNTT", 151), ("DTVT", 153), ("KETOAN", 130))

# Price of one credit (VND) by the calendar year a term starts.
CREDIT_PRICES = ((2021, 440_000), (2022, 460_000), (2023, 484_000), (2024, 508_000), (2025, 534_000))

# Term scholarship tiers: (min conduct, min term GPA, tier, amount in VND), first match wins.
SCHOLARSHIP_TIERS = (
    (90, D("3.60"), "excellent", 8_000_000),
    (80, D("3.20"), "very_good", 3_600_000),
    (65, D("2.50"), "good", 1_200_000),
)


@dataclass(frozen=True)
class Policy:
    grade_bands: tuple = GRADE_BANDS
    grade_fail_letter: str = "F"
    grade_fail_points: Decimal = D("0.0")
    grade_ceiling: Decimal = D("10.01")  # totals at or above it map to F
    pass_mark: Decimal = D("4.00")
    score_weights: tuple = SCORE_WEIGHTS
    letters: tuple = ("A+", "A", "B+", "B", "C+", "C", "D+", "D", "F")

    conduct_bands: tuple = CONDUCT_BANDS
    conduct_fallback: str = "weak"
    conduct_audit_bands: tuple = CONDUCT_AUDIT_BANDS
    conduct_audit_fallback: str = "poor"

    standing_bands: tuple = STANDING_BANDS
    standing_fallback: str = "weak"
    warning_gpa: Decimal = D("2.0")
    risk_very_high_gpa: Decimal = D("1.0")
    risk_high_gpa: Decimal = D("1.5")
    risk_labels: tuple = ("very_high", "high", "medium", "low")

    degree_fail_pct: int = 5          # first-attempt failures above this % of programme size downgrade
    degree_cap_pct: int = 25          # fixed-size report: above this the class drops to average
    program_sizes: tuple = PROGRAM_SIZES
    default_program_credits: int = 151

    statuses: tuple = ("active", "on_leave", "dropped", "graduated")
    active_status: str = "active"
    graduated_status: str = "graduated"
    dropped_status: str = "dropped"
    default_enrollment_status: str = "registered"
    withdrawn_status: str = "withdrawn"
    summer_term_name: str = "HK3"
    regular_term_names: tuple = ("HK1", "HK2")

    scholarship_gpa: Decimal = D("3.2")
    scholarship_tier1_gpa: Decimal = D("3.6")
    scholarship_conduct: int = 80
    low_conduct: int = 50
    combined_risk_levels: tuple = ("high", "medium")

    credit_prices: tuple = CREDIT_PRICES
    default_credit_price: int = 460_000
    summer_surcharge_pct: int = 10
    scholarship_tiers: tuple = SCHOLARSHIP_TIERS
    scholarship_quota_pct: int = 10

    dismissal_gpa: Decimal = D("0.50")
    final_term_gpa: Decimal = D("2.2")
    gpa_floor: Decimal = D("0.10")

    student_id_pattern: str = r"^B2[1-4]DC[A-Z]{2,3}[0-9]{7}$"
    strict_student_id_pattern: str = r"^B2[1-4]DC(KT|VT|CN)[0-9]{7}$"
    term_pattern: str = r"^HK[123]-[0-9]{4}-[0-9]{2}$"
    email_pattern: str = r".*@.*\..*"
    cohort_starts: tuple = (("B21", "HK1-2021-22"), ("B22", "HK1-2022-23"), ("B23", "HK1-2023-24"), ("B24", "HK1-2024-25"))
    extra: dict = field(default_factory=dict)


DEFAULT_POLICY = Policy()
