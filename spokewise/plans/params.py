"""Default parameters of the warehouse jobs."""

import datetime as dt

SINCE = dt.date(2021, 1, 1)            # trips before this day are not counted
BIKE_TYPE = "electric"                 # only this bike type counts, compared exactly
STATION_STATUS = "active"              # only stations with exactly this status count
CURRENCY = "EUR"                       # currency of the bike prices
CITY = "Lakemont, TX, United States"   # weather city of the bike-share system
RATES_START = dt.date(2023, 1, 1)      # first requested rate-sheet day
RATES_END = dt.date(2024, 12, 31)      # last requested rate-sheet day
