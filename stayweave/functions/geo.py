"""Geohash encoding and great-circle distances.

Geohashes of a given length form a regular grid. Jobs group by numeric cell ID, which costs only
two divisions per row, and encode the geohash string after aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayweave.functions.numbers import is_finite

EARTH_RADIUS_KM = 6371.0

# The 32 geohash characters in order of value, and the corresponding digits used by `conv`.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
_BASE_32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def is_valid_coordinate(lat: Column, lng: Column) -> Column:
    """Check that both coordinates are finite and the latitude is in `[-90, 90)`. Never null."""
    return F.coalesce((lat >= -90) & (lat < 90) & is_finite(lng), F.lit(False))


def haversine_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lng_term = F.pow(F.sin(F.radians(lng_b - lng_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lng_term
    return F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


@dataclass(frozen=True)
class GeohashGrid:
    """The grid of geohashes with `precision` characters, with cell IDs in column-major order."""

    precision: int

    def __post_init__(self) -> None:
        if not 1 <= self.precision <= 12:
            raise ValueError("a geohash has 1 to 12 characters")

    @property
    def columns(self) -> int:
        return 2 ** (5 * self.precision - self._row_bits)

    @property
    def rows(self) -> int:
        return 2**self._row_bits

    @property
    def _row_bits(self) -> int:
        return 5 * self.precision // 2

    def cell(self, lat: Column, lng: Column) -> Column:
        """Return the ID of the cell containing a point, or null for invalid coordinates.

        Longitude wraps around. The offset to the grid's centre is added after flooring, since
        adding 90 or 180 degrees first would round tiny negative coordinates into the next cell.
        """
        col_idx = F.floor(lng % 360 / (360 / self.columns)) + self.columns // 2
        row_idx = F.floor(lat / (180 / self.rows)) + self.rows // 2
        return F.when(is_valid_coordinate(lat, lng), self._number(col_idx, row_idx))

    def column_of(self, cell_id: Column) -> Column:
        """Return the cell's column index, counted from west to east."""
        return F.shiftright(cell_id, self._row_bits)

    def row_of(self, cell_id: Column) -> Column:
        """Return the cell's row index, counted from south to north."""
        return cell_id.bitwiseAND(self.rows - 1)

    def moved(
        self, cell_id: Column, east_offset: Column, north_offset: Column
    ) -> Column:
        """Return the cell ID at an offset, wrapping at the antimeridian, or null beyond a pole."""
        row_idx = self.row_of(cell_id) + north_offset
        shifted_id = self._number(self.column_of(cell_id) + east_offset, row_idx)
        return F.when(row_idx.between(0, self.rows - 1), shifted_id)

    def centre(self, cell_id: Column) -> tuple[Column, Column]:
        """Return the latitude and longitude of the cell's centre."""
        lat = (self.row_of(cell_id) + 0.5) * (180 / self.rows) - 90
        lng = (self.column_of(cell_id) + 0.5) * (360 / self.columns) - 180
        return lat, lng

    def name(self, cell_id: Column) -> Column:
        """Return the cell's geohash: its column and row bits, interleaved and base-32 encoded."""
        col_bits = _spread_bits(self.column_of(cell_id))
        row_bits = _spread_bits(self.row_of(cell_id))
        morton_code = (
            col_bits + row_bits * 2 if self.precision % 2 else col_bits * 2 + row_bits
        )
        digits = F.lpad(F.conv(morton_code.cast("string"), 10, 32), self.precision, "0")
        return F.translate(digits, _BASE_32_DIGITS, GEOHASH_ALPHABET)

    def geohash(self, lat: Column, lng: Column) -> Column:
        """Return the lowercase geohash of a point, or null for invalid coordinates."""
        return self.name(self.cell(lat, lng))

    def is_name(self, text: Column) -> Column:
        """Check whether `text` is a valid geohash at this grid's precision."""
        return text.rlike(rf"^[{GEOHASH_ALPHABET}]{{{self.precision}}}\z")

    def _number(self, col_idx: Column, row_idx: Column) -> Column:
        return F.pmod(col_idx, F.lit(self.columns)) * self.rows + row_idx


# Hotels are joined to weather on four-character geohashes, about 39 by 20 km at the equator.
WEATHER_GRID = GeohashGrid(precision=4)


def _spread_bits(value: Column) -> Column:
    """Insert a zero before every bit by interpreting the binary digits in base 4."""
    return F.conv(F.bin(value), 4, 10).cast("long")
