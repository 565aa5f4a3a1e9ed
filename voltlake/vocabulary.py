"""Fixed vocabulary of the feeds: identifiers, labels and formats.

These values must match what the providers publish and what downstream
consumers expect, so they are stated here once, plainly.
"""

from __future__ import annotations

# Grid dataset id -> series label used by the silver and gold models.
SERIES_BY_DATASET: dict[int, str] = {
    75: "wind_production",
    193: "total_consumption",
    245: "wind_forecast",
}

# Series label -> column name in the hourly pivot and the mart.
SERIES_COLUMNS: dict[str, str] = {
    "wind_production": "wind_production_mw",
    "total_consumption": "total_consumption_mw",
    "wind_forecast": "wind_forecast_mw",
}

# Weather parameter name -> wide column name in stg_weather and the facts.
WEATHER_MEASURES: dict[str, str] = {
    "TA_PT1H_AVG": "temp_c",
    "WS_PT1H_AVG": "wind_speed_ms",
    "WS_PT1H_MAX": "wind_gust_ms",
    "WD_PT1H_AVG": "wind_direction_deg",
}

# Price document period resolutions -> slot length in minutes.
PRICE_RESOLUTIONS: dict[str, int] = {"PT60M": 60, "PT15M": 15}

# Namespace of day-ahead publication documents; other namespaces carry no prices.
PRICE_NAMESPACE = "urn:iec62325.351:tc57wg16:451-3:publicationdocument:7:3"

# Wall-clock zone of the bidding zone and of all local-time columns.
LOCAL_ZONE = "Europe/Helsinki"

# Longest parameter name the weather table accepts.
MAX_PARAMETER_NAME_LENGTH = 50

# Feed source names as they appear in requests and the bronze archive.
SOURCE_PRICES = "entso_e"
SOURCE_GRID = "fingrid"
SOURCE_WEATHER = "fmi"
SOURCES = (SOURCE_PRICES, SOURCE_GRID, SOURCE_WEATHER)

# Archive file extension per source.
ARCHIVE_EXTENSIONS: dict[str, str] = {SOURCE_PRICES: "xml", SOURCE_GRID: "json", SOURCE_WEATHER: "xml"}

# Bidding zone and document type requested from the price provider.
PRICE_ZONE = "10YFI-1--------U"
PRICE_DOCUMENT_TYPE = "A44"

# Records per page requested from the grid provider.
GRID_PAGE_SIZE = 10000

# Stored query of hourly weather observations.
WEATHER_STORED_QUERY = "fmi::observations::weather::hourly::simple"
