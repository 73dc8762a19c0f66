"""spokewise: Spark jobs that turn raw bike-share feeds into keyed, analysis-ready tables.

The library reads messy delimited price files, daily exchange-rate sheets, quoted
weather CSV and trip records; deduplicates them in delivery order; converts prices
with exact decimal arithmetic; aggregates trips into daily round-trip usage;
enriches that usage with temperature, manufacturer and CZK price; and merges every
result into keyed target tables with audit timestamps.

Every job is a DataFrame -> DataFrame function. Only ``spokewise.sources`` and
``spokewise.sinks`` touch storage.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
