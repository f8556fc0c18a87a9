"""Classifications from entity codes and roster fields."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicledger.config import DEFAULT, Settings
from civicledger.functions.text import strip


def contributor_type(entity_code: Column, settings: Settings = DEFAULT) -> Column:
    """``Individual`` for the exact individual code, else ``Organization`` (null included)."""
    return F.when(entity_code == settings.individual_code, F.lit("Individual")).otherwise(F.lit("Organization"))


def contributor_category(entity_code: Column, settings: Settings = DEFAULT) -> Column:
    """Readable category of an entity code, exact match; null for anything else."""
    lookup = F.create_map(*[F.lit(v) for v in chain.from_iterable(settings.categories)])
    return F.try_element_at(lookup, entity_code)


def office_jurisdiction(contest: Column, settings: Settings = DEFAULT) -> Column:
    """Council district, school district or citywide, from the contest name."""
    low = F.lower(contest)
    return (
        F.when(contest.isNull(), F.lit(None).cast("string"))
        .when(low.startswith(settings.council_prefix), F.lit(settings.council_label))
        .when(low.startswith(settings.school_prefix), F.lit(settings.school_label))
        .otherwise(F.lit(settings.citywide_label))
    )


def display_name(committee_type: Column, candidate: Column, committee_name: Column,
                 settings: Settings = DEFAULT) -> Column:
    """The candidate for candidate committees, else the committee name; stripped."""
    chosen = F.when(committee_type == settings.candidate_committee_type, candidate).otherwise(committee_name)
    return strip(chosen)
