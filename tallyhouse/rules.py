"""Business rules: the labels, bounds and thresholds used in cleaning and analysis."""

from datetime import date

# Default reporting date. Sales after this date are treated as future-dated.
AS_OF = date(2026, 3, 1)

# Map lower-case aliases to canonical labels. Any other value is title-cased.
CATEGORY_ALIASES = {
    "smart-phone": "Smartphones",
    "smartphone": "Smartphones",
    "laptop": "Laptops",
    "monitor": "Monitores",
    "tablet": "Tablets",
    "???": "Sin categoría",
}
CITY_ALIASES = {"bog": "Bogotá", "med": "Medellín"}

# Labels for a missing category or city, and for a missing shipping status.
MISSING_LABEL = "Nan"
UNKNOWN_STATUS = "Desconocido"

# Placeholder categories in clean data that carry no product information.
UNINFORMATIVE_CATEGORIES = (CATEGORY_ALIASES["???"], MISSING_LABEL)

# Tokens in free-text lead times: the unit to ignore, and the keyword for zero days.
LEAD_TIME_UNIT = "días"
LEAD_TIME_IMMEDIATE = "inmediato"

# Lower-case answers that mean a support ticket was opened.
TICKET_ANSWERS = ("sí", "si", "1", "yes")

# Inclusive bounds of valid feedback values.
RATING_RANGE = (1, 5)
AGE_RANGE = (18, 100)
NPS_RANGE = (-100, 100)

# A sale has an active ticket when more than this fraction of its responses report one.
ACTIVE_TICKET_SHARE = 0.5

# A distribution is asymmetric if its absolute skewness is at or above this threshold.
ASYMMETRIC_SKEWNESS = 0.5

# A sale is discounted if its price is below this percentage of its product's usual price.
DISCOUNTED_BELOW_PCT = 90

ONLINE_CHANNEL = "Online"

# Month label for sales with a missing or unparseable date.
UNDATED = "undated"
