"""Settings that name places, spellings, forms and labels.

The defaults describe the city whose ethics office publishes the data; every
transformation takes a ``Settings`` so another jurisdiction can swap them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class Settings:
    # Canonical spelling of the home city and the exact misspellings mapped to it.
    home_city: str = "Oakland"
    home_city_variants: tuple[str, ...] = (
        "OAKLAND",
        "OakLand",
        "Oaklalnd",
        "Oaklannd",
        "Okaland",
        "oakland",
    )
    home_state: str = "CA"
    # Labels of contributor_region.
    region_home: str = "In Oakland"
    region_state: str = "Other CA City"
    region_out: str = "Out of State"
    # Entity code to contributor category.
    categories: tuple[tuple[str, str], ...] = (
        ("RCP", "Committee"),
        ("IND", "Individual"),
        ("OTH", "Business/Other"),
        ("COM", "Committee"),
        ("PTY", "Political Party"),
        ("SCC", "Small Contributor Committee"),
    )
    individual_code: str = "IND"
    # Filing form names whose reports cover a period and compete for days.
    periodic_forms: tuple[str, ...] = ("FPPC460", "FPPC465")
    form_prefix: str = "FPPC"
    # Transaction schedules.
    contribution_forms: tuple[str, ...] = ("F460A", "F460C")
    expenditure_form: str = "F460E"
    late_filing_form: str = "497"
    late_record_type: str = "S497"
    # Keys inside nested maps.
    sos_registration_key: str = "CA SOS"
    filing_sos_key: str = "Registration_CA SOS"
    filing_reg_type_key: str = "RegType1"
    candidate_committee_type: str = "Candidate or Officeholder"
    # Prefixes of lower-cased contest names and their office jurisdiction.
    council_prefix: str = "city council district "
    council_label: str = "Council District"
    school_prefix: str = "ousd district"
    school_label: str = "Oakland Unified School District"
    citywide_label: str = "Citywide"
    # Filing ids to leave out; empty by default.
    skip_filings: tuple[str, ...] = field(default_factory=tuple)


DEFAULT = Settings()

# Date at which the registered jobs evaluate "the last passed deadline".
# Production callers pass the run date explicitly.
DEFAULT_AS_OF = date(2024, 10, 24)
