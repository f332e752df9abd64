"""Names and schemas of the library's input tables."""

from __future__ import annotations

STREAMS = "artist_mstreams_week"
SOCIAL = "artist_social_week"
ACCOUNTS = "artist_instagram"
TICKETS_L = "lsecondaryticket_artist_week"
TICKETS_T = "tsecondaryticket_artist_week"
MARKET_STREAMS = "artist_mstreams_dma_week"
MARKET_TICKETS_L = "lsecondaryticket_artist_dma_week"
MARKET_TICKETS_T = "tsecondaryticket_artist_dma_week"
SAVED_PREDICTIONS = "saved_predictions"
SAVED_RESULTS = "saved_results"

ARTIST_FEEDS = (STREAMS, SOCIAL, ACCOUNTS, TICKETS_L, TICKETS_T)
MARKET_FEEDS = (MARKET_STREAMS, MARKET_TICKETS_L, MARKET_TICKETS_T)
FEEDS = ARTIST_FEEDS + MARKET_FEEDS

# Weekly ticket feeds keyed by source letter, in order of precedence.
TICKET_SOURCES = {"l": TICKETS_L, "t": TICKETS_T}

# Maps each market-count column in the panel to its source feed.
REACH_SOURCES = {
    "dma_count_streams": MARKET_STREAMS,
    "dma_count_tickets_l": MARKET_TICKETS_L,
    "dma_count_tickets_t": MARKET_TICKETS_T,
}

# Panel columns for the stream count and its running total.
STREAM_COUNT = "number_of_streams"
CUMULATIVE_STREAMS = "cleaned_cumulative_spotify_streams"

# Numeric columns of the weekly ticket feeds, in panel order.
TICKET_MEASURES = (
    "genre_id",
    "st_event_count",
    "st_num_tickets",
    "st_order_value",
    "st_avg_price",
)
TICKET_SALES = ("st_event_count", "st_num_tickets", "st_order_value")

# Account columns grouped by metric category.
ENGAGEMENT = ("engagement_rate", "avg_likes", "avg_comments", "avg_views")
AUDIENCE_QUALITY = ("notable_users_ratio", "audience_credibility")
AGES = (
    "ages_13_17",
    "ages_18_24",
    "ages_25_34",
    "ages_35_44",
    "ages_45_64",
    "ages_65_",
)
GENDERS = ("male_amount", "female_amount")
ETHNICITIES = (
    "follower_white",
    "follower_african_american",
    "follower_asian",
    "follower_hispanic",
)
PANEL_LANGUAGES = (
    "follower_lang_en",
    "follower_lang_es",
    "follower_lang_pt",
    "follower_lang_de",
    "follower_lang_fr",
    "follower_lang_zh",
)
OTHER_LANGUAGES = ("follower_lang_id", "follower_lang_ru")

AUDIENCE_COUNTS = GENDERS + AGES + ETHNICITIES + PANEL_LANGUAGES + OTHER_LANGUAGES
PANEL_AUDIENCE = AUDIENCE_QUALITY + AGES + GENDERS + ETHNICITIES + PANEL_LANGUAGES

_ARTIST = {"artist_id": "bigint", "artist_name": "string"}
_PLATFORM = {"platform_id": "bigint", "platform_name": "string"}
_MARKET = {"dma_id": "bigint", "dma_name": "string"}
_LISTENING_WEEK = {"week_start_date": "string", "week_end_date": "string"}
_TICKET_WEEK = {"start_date": "string", "end_date": "string"}
_SALES = {
    "st_event_count": "bigint",
    "st_num_tickets": "bigint",
    "st_order_value": "double",
}
_PRICED_SALES = {**_SALES, "st_avg_price": "double"}

SCHEMAS: dict[str, dict[str, str]] = {
    STREAMS: {**_ARTIST, **_PLATFORM, **_LISTENING_WEEK, STREAM_COUNT: "bigint"},
    SOCIAL: {**_ARTIST, **_PLATFORM, **_LISTENING_WEEK, "max_following": "bigint"},
    ACCOUNTS: {
        "account_id": "bigint",
        **_ARTIST,
        "num_followers": "bigint",
        **dict.fromkeys(ENGAGEMENT + AUDIENCE_COUNTS + AUDIENCE_QUALITY, "double"),
        "credibility_class": "string",
        "last_updated": "timestamp_ntz",
        "created_at": "timestamp_ntz",
    },
    TICKETS_L: {
        **_ARTIST,
        "genre_id": "bigint",
        "genre": "string",
        **_TICKET_WEEK,
        **_SALES,
    },
    TICKETS_T: {**_ARTIST, **_TICKET_WEEK, **_PRICED_SALES},
    MARKET_STREAMS: {**_ARTIST, **_MARKET, **_LISTENING_WEEK, STREAM_COUNT: "bigint"},
    MARKET_TICKETS_L: {**_ARTIST, **_MARKET, **_TICKET_WEEK, **_PRICED_SALES},
    MARKET_TICKETS_T: {**_ARTIST, **_MARKET, **_TICKET_WEEK, **_PRICED_SALES},
    SAVED_PREDICTIONS: {
        "run_name": "string",
        "model": "string",
        "artist_id": "bigint",
        "week": "string",
        "y_true": "double",
        "y_pred": "double",
    },
    SAVED_RESULTS: {"run_name": "string", "results_json": "string"},
}

# A column has the same type in every table that contains it.
COLUMN_TYPES = {
    column: dtype for schema in SCHEMAS.values() for column, dtype in schema.items()
}


def schema_ddl(table: str) -> str:
    """Return a table's full schema as a DDL string for Spark readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())
