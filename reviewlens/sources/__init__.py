"""Typed readers and writers for the business-review tables."""

from reviewlens.sources.tables import (
    SCHEMAS, parse_json_lines, read_table, read_json_table)
from reviewlens.sources.restaurants import read_restaurants, flatten_restaurants
