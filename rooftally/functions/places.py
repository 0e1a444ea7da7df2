"""Extract wards, districts and cities from addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, split

from rooftally.functions.arrays import element_from_end
from rooftally.functions.text import case_when, strip

# The districts of Ho Chi Minh City in matching order, and those that were merged into Thủ Đức City.
DISTRICTS = (
    *(f"quận {number}" for number in range(1, 13)),
    *(
        "bình tân",
        "bình thạnh",
        "gò vấp",
        "phú nhuận",
        "tân bình",
        "tân phú",
        "thủ đức",
    ),
    *("bình chánh", "cần giờ", "củ chi", "hóc môn", "nhà bè"),
)
MERGED_DISTRICTS = dict.fromkeys(("quận 2", "quận 9", "thủ đức"), "TP. Thủ Đức")


def extract_admin_levels(parts: Column) -> dict[str, Column]:
    """Extract `city`, `district` and `ward` from an array of place names ordered from most to least specific."""
    return {
        level: strip(element_from_end(parts, position))
        for position, level in enumerate(("city", "district", "ward"), 1)
    }


def parse_address(address: Column) -> dict[str, Column]:
    """Return `address_full` and the administrative levels of a comma-separated address."""
    return {"address_full": address, **extract_admin_levels(split(address, ","))}


def canonical_district(address: Column, whole_numbers: bool = False) -> Column:
    """Return the canonical name of the first entry in `DISTRICTS` that the address contains, or null.

    Substring matching treats `Quận 12` as `Quận 1`. Set `whole_numbers` to match the full district number.
    """
    lowered = lower(address)

    def contains_district(name: str) -> Column:
        is_match = lowered.contains(name)
        return (
            is_match & lowered.rlike(f"{name}(?![0-9])")
            if whole_numbers and name[-1].isdigit()
            else is_match
        )

    return case_when(
        (contains_district(name), MERGED_DISTRICTS.get(name, name.title()))
        for name in DISTRICTS
    )
