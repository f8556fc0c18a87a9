"""Column expressions: built-in Spark functions only, so they stay inside whole-stage codegen."""

from civicledger.functions.address import (
    address_fields,
    address_point,
    canonical_city,
    contributor_region,
    first_address,
)
from civicledger.functions.codes import contributor_category, contributor_type, display_name, office_jurisdiction
from civicledger.functions.dates import day_as_written, instant, midnight, utc_year
from civicledger.functions.text import form_number, remove_text, strip

__all__ = [
    "address_fields", "address_point", "canonical_city", "contributor_region", "first_address",
    "contributor_category", "contributor_type", "display_name", "office_jurisdiction",
    "day_as_written", "instant", "midnight", "utc_year",
    "form_number", "remove_text", "strip",
]
