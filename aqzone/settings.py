"""Domain constants used as defaults by the operators.

Every operator takes these as keyword arguments, so a deployment for another
city or standard only changes its call sites.
"""

from __future__ import annotations

# Parameters kept at ingest, compared as exact text.
ALLOWED_PARAMETERS = ("pm25", "no2", "temperature", "humidity", "wind_speed", "pressure")

# Monitoring box in WGS84 degrees: west, south, east, north (edges included).
MONITOR_BOX = (80.1, 12.8, 80.35, 13.2)

# Indian National Ambient Air Quality Standard: daily PM2.5 limit in µg/m³.
PM25_DAILY_LIMIT = 60.0

# Risk bands, checked top-down with strict ">" on the score (percent of the limit):
# (lower bound, level, colour, advice). A score at or below every bound, or a
# missing score, falls through to LOW_RISK.
RISK_BANDS = (
    (100.0, "High", "#d73027", "Wear N95 masks; limit outdoor exercise."),
    (50.0, "Moderate", "#fee08b", "Sensitive groups should reduce heavy exertion."),
)
LOW_RISK = ("Low", "#1a9850", "Air quality is good. Enjoy outdoor activities.")

# Labels for wards whose zone has no reading at all.
UNKNOWN_RISK_LABEL = "Unknown (No Sensors)"
NO_VALUE_LABEL = "N/A"
NO_DATA_LABEL = "No Data"
NO_SENSOR_ACTION = "Monitor installation recommended."

# Unit suffixes of the map labels.
PM25_UNIT_SUFFIX = " µg/m³"
WIND_UNIT_SUFFIX = " m/s"

# Choropleth: number of equal-width colour classes.
COLOUR_CLASSES = 6

# Web map used for marker clustering: tile size in pixels, default zoom, cell size.
TILE_SIZE_PX = 256
MARKER_ZOOM = 11
MARKER_CELL_PX = 80

# Greedy marker clustering: zoom levels of the web map (0 to its default
# maximum of 18), cluster radius in pixels, and the side in pixels of the map
# blocks that are clustered in parallel (any side gives the same clusters).
CLUSTER_ZOOMS = tuple(range(0, 19))
CLUSTER_RADIUS_PX = 80
CLUSTER_BLOCK_PX = 1024

# Weather analysis: the PM2.5 fits and the summary statistics.
FIT_PARAMETERS = ("humidity", "temperature")
PAIRED_PARAMETERS = ("humidity", "temperature", "wind_speed")
ADJUSTED_FOR = ("humidity", "temperature", "wind_speed")
SUMMARY_PARAMETERS = ("pm25", "no2", "temperature", "wind_speed")

# Bootstrap band of the PM2.5 fit.
BAND_RESAMPLES = 1000
BAND_BLOCKS = 8192
BAND_GRID_POINTS = 100
BAND_LEVEL = 95.0
BAND_SEED = 20250701

# Station load: stations saved per listing.
STATIONS_PER_LOAD = 5

# Forecast of a zone's next day: the mean of so many measured days before it.
FORECAST_DAYS = 28

# Heatmap: grid step in degrees, and the least distance in km that a weight is computed with.
HEATMAP_STEP = 0.01
HEATMAP_LEAST_KM = 0.001
