"""Extract descriptive attributes that appear only as free text on an HTML listing page.

All attributes are optional: a missing attribute is null and is never inferred from the make or
model.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import extract_first_match, normalize_whitespace
from lotledger.sites import html_fields

# An unclosed list item also contains the next item's text, so strip that suffix.
_LEAF_DETAIL_LINES_SQL = """
    transform(page.details, (line, i) -> IF(
        endswith(line, concat(' ', get(page.details, i + 1))),
        left(line, length(line) - length(page.details[i + 1]) - 1),
        line))"""

_ENGINE_LINE = (
    r"\d[\s-]*(?:lit(?:er|re)|l|cc|ci|cubic[\s-]inch)\b(?!.*\b(?:tank|fuel cell)\b)"
    r"|\b(?:v-?(?:6|8|10|12)|(?:inline|flat|straight)-\w+|rotary engine|electric motors?)\b"
)
_EXTERIOR_COLOR = r"(?iU)^(?:(?:re)?finished in (.+)|(.+?) (?:re)?paint(?:work)?\b.*)"
_INTERIOR_COLOR = r"(?iU)^(.+?)(?: (?:leather(?:ette)?|hide|cloth|vinyl|velour|suede))* (?:upholstery|interior)\b"

# Map each canonical value to its regex pattern. Earlier entries take precedence.
_DRIVETRAINS = {
    "four-wheel drive": r"4[x×]4|4wd|four[\s-]wheel[\s-]drive|transfer case",
    "all-wheel drive": r"awd|all[\s-]wheel[\s-]drive",
    "front-wheel drive": r"fwd|front[\s-]wheel[\s-]drive",
    "rear-wheel drive": r"rwd|rear[\s-]wheel[\s-]drive",
}
_BODY_STYLES = {
    "convertible": r"convertibles?|cabrio(?:let)?|roadsters?|sp[iy]der|targa|targetta|open tops?",
    "coupe": r"coup[eé]s?|fastback|berlinetta",
    "wagon": r"wagons?|estates?|shooting brake|long roofs?",
    "sedan": r"sedans?|saloons?",
    "hatchback": r"hatchbacks?|liftback",
    "pickup": r"pick-?ups?",
    "suv": r"suvs?",
    "van": r"(?:mini)?vans?",
}
_TITLE_STATUSES = {
    "salvage": r"salvage(?: \w+){0,2} title",
    "rebuilt": r"(?:rebuilt|reconstructed)(?: \w+){0,2} title",
    "clean": r"cle(?:an|ar)(?: \w+){0,2} title",
    "bill of sale": r"bill of sale|no title",
}
_SELLER_TYPES = {"private party": r"private (?:party|seller)", "dealer": r"dealer"}


def _first_matching_choice(text: Column, choices: Mapping[str, str]) -> Column:
    return F.coalesce(
        *[
            F.when(text.rlike(rf"(?iU)\b(?:{pattern})\b"), value)
            for value, pattern in choices.items()
        ]
    )


def extra_attributes(documents: DataFrame) -> DataFrame:
    """Extract engine, drivetrain, body_style, exterior_color, interior_color, title_status and seller_type per page."""
    pages = (
        html_fields.with_page(documents)
        .transform(html_fields.with_groups)
        .transform(html_fields.with_product)
        .transform(html_fields.with_title)
        .withColumn(
            "page", F.col("page").withField("details", F.expr(_LEAF_DETAIL_LINES_SQL))
        )
    )
    text_df = pages.select(
        "source_listing_id",
        F.coalesce("product_name", "page.meta_title").alias("headline"),
        F.concat_ws("\n", "page.details").alias("details"),
        F.concat_ws("\n", html_fields.group_values("Category")).alias("categories"),
        normalize_whitespace(html_fields.detail_line(_ENGINE_LINE)).alias("engine"),
        normalize_whitespace(
            html_fields.detail_line(r"^(?:re)?finished in |\b(?:re)?paint(?:work)?\b")
        ).alias("paint"),
        normalize_whitespace(
            html_fields.detail_line(r"\b(?:upholstery|interior)\b")
        ).alias("trim"),
        extract_first_match(
            "page.seller_item", r"Private Party or Dealer\W*(.*)"
        ).alias("seller"),
    )
    return text_df.select(
        "source_listing_id",
        "engine",
        _first_matching_choice(
            F.concat_ws("\n", "headline", "details"), _DRIVETRAINS
        ).alias("drivetrain"),
        F.coalesce(
            _first_matching_choice(text_df["headline"], _BODY_STYLES),
            _first_matching_choice(text_df["categories"], _BODY_STYLES),
        ).alias("body_style"),
        F.when(
            text_df["paint"].rlike(_EXTERIOR_COLOR),
            F.regexp_replace("paint", _EXTERIOR_COLOR, "$1$2"),
        ).alias("exterior_color"),
        extract_first_match("trim", _INTERIOR_COLOR).alias("interior_color"),
        _first_matching_choice(text_df["details"], _TITLE_STATUSES).alias(
            "title_status"
        ),
        _first_matching_choice(text_df["seller"], _SELLER_TYPES).alias("seller_type"),
    )
