"""Default thresholds, vocabularies and post templates, with per-job overrides via ``Settings``."""

import json
from dataclasses import dataclass, replace
from datetime import date, datetime, timezone

DOMESTIC_SCOPE = "TR"
FOREIGN_SCOPE = "G20"
SCOPES = (DOMESTIC_SCOPE, FOREIGN_SCOPE)
DOMESTIC_SUFFIX = ".tr"
DOMESTIC_COUNTRY = "TR"
MAJOR_COUNTRIES = ("US", "GB", "DE", "FR", "JP", "CN")

POSITIVE = "positive"
NEGATIVE = "negative"
DIRECTIONS = (POSITIVE, NEGATIVE)

WINDOW_HOURS = 24
TONE_LIMIT = 15
MIN_KEYWORD_ARTICLES = 3
MIN_GAUGE_ARTICLES = 30
MIN_COMPANY_ARTICLES = 2
MIN_RANKED_COMPANIES = 3
RANKING_LENGTH = 10
MAX_DOMAIN_SHARE = 0.6
DIAL_LIMIT = 10
LATE_AFTER_MINUTES = 30
# Dictionaries up to this row count are shipped inline with the tasks; larger ones are joined.
MAX_INLINE_RULES = 20_000

EXPECTED_COMPANIES = 100
EXPECTED_KEYWORDS = 28

# Default timestamp for trial runs, which specify neither ``as_of`` nor an output folder.
TRIAL_AS_OF = datetime(2024, 1, 2, 22, tzinfo=timezone.utc)
# Default training cutoff: classifiers train on earlier records and score the rest.
DEFAULT_TRAINING_END = datetime(2024, 1, 3, tzinfo=timezone.utc)
DEFAULT_FIRST_FORECAST = date(2024, 1, 1)

# Article fields searched for names, in concatenation order.
SEARCHED_FIELDS = (
    "v2themes",
    "v2persons",
    "v2organizations",
    "allnames",
    "extras",
    "documentidentifier",
)

# Theme code substrings that classify an article as financial.
THEME_TERMS = (
    "econ_",
    "fncact_",
    "tax_",
    "bus_",
    "fin_",
    "bankruptcy",
    "invest",
    "stock",
    "bourse",
    "market",
    "trade",
    "revenue",
    "profit",
    "earning",
    "dividend",
    "ipo",
    "merger",
    "acquisition",
    "inflation",
    "gdp",
    "fiscal",
    "monetary",
)

HOURS_PLACEHOLDER = "{hours}"


@dataclass(frozen=True)
class Wording:
    """Turkish post templates. The comment above each template lists its ``%s`` arguments.

    ``{hours}`` is a placeholder for the window length, so the text stays accurate if it changes.
    """

    # (Inclusive upper bound, label) per band, followed by labels for the top band and for no data.
    bands: tuple[tuple[float, str], ...] = (
        (-3, "Düşüş"),
        (-1, "Hafif Düşüş"),
        (1, "Nötr"),
        (3, "Hafif Yükseliş"),
    )
    top_band: str = "Yükseliş"
    no_band: str = "Veri Yok"
    no_value: str = "N/A"
    home: str = "TÜRKİYE"
    abroad: str = "ULUSLARARASI"
    positive: str = "pozitif"
    negative: str = "negatif"
    time_format: str = "dd.MM.yyyy HH:mm"
    # Time.
    gauge_title: str = "VARX100 Haber Duygu Göstergesi\n%s UTC\n\n"
    # Scope, value, band, hit count.
    gauge_line: str = "%s: %s (%s)\n  %s haber analiz edildi\n\n"
    # Direction, scope, time.
    ranking_title: str = "VARX100 En %s Haberler (%s)\n%s UTC ({hours}sa)\n\n"
    # Rank, company, value, hit count.
    ranking_line: str = "%s. %s: %s (%s haber)\n"
    # Company, direction, value, number of ranked companies.
    headline: str = (
        "%s, son {hours} saatte en %s haberlere sahip (%s). Toplam %s şirket değerlendirildi."
    )
    footer: str = "Yatırım tavsiyesi değildir.\n#VARX100 #BorsaIlvara #Borsa #Hisse"
    # First recap post: scope, time. Replies: scope, post number.
    recap_title: str = (
        "VARX100 Haber Özeti (%s)\n%s UTC ({hours}sa), son {hours} saatte:\n\n"
    )
    recap_reply_title: str = "VARX100 Haber Özeti (%s) ({hours}sa) [%s]\n\n"
    # Rank, company, value, hit count; then the previous period's value, if available.
    recap_line: str = "%s. %s: %s (%s haber)"
    recap_previous: str = ", önceki %s"
    recap_footer: str = "\n\nYatırım tavsiyesi değildir."
    max_body_length: int = 200
    max_post_length: int = 280

    def for_window(self, hours: int) -> "Wording":
        """Return a copy with the ``{hours}`` placeholder replaced by the window length."""
        templates = {
            name: text for name, text in vars(self).items() if isinstance(text, str)
        }
        rendered = {
            name: text.replace(HOURS_PLACEHOLDER, str(hours))
            for name, text in templates.items()
        }
        return replace(self, **rendered)


TURKISH_TEMPLATES = Wording()


@dataclass(frozen=True)
class Settings:
    """Job configuration: article filters, lookback window, publishing thresholds and templates."""

    home_suffix: str = DOMESTIC_SUFFIX
    theme_terms: tuple[str, ...] = THEME_TERMS
    searched_fields: tuple[str, ...] = SEARCHED_FIELDS
    tone_limit: int = TONE_LIMIT
    window_hours: int = WINDOW_HOURS
    min_keyword_articles: int = MIN_KEYWORD_ARTICLES
    min_gauge_articles: int = MIN_GAUGE_ARTICLES
    min_company_articles: int = MIN_COMPANY_ARTICLES
    min_ranked_companies: int = MIN_RANKED_COMPANIES
    ranking_length: int = RANKING_LENGTH
    max_inline_rules: int = MAX_INLINE_RULES
    wording: Wording = TURKISH_TEMPLATES

    @classmethod
    def from_json(cls, text: str) -> "Settings":
        """Parse a JSON object of overrides to the defaults. Unknown keys raise ``TypeError``."""
        values = json.loads(text, object_hook=_lists_to_tuples)
        return cls(**values | {"wording": Wording(**values.get("wording", {}))})


def resolve_run_time(
    as_of: datetime | None,
    output_dir: str | None,
    default_as_of: datetime = TRIAL_AS_OF,
) -> datetime:
    """Return the UTC timestamp of a single run. ``as_of`` is required if ``output_dir`` is set."""
    if as_of is None and output_dir is not None:
        raise ValueError("A run that writes to an output folder needs as_of")
    as_of = as_of or default_as_of
    return (
        as_of.astimezone(timezone.utc)
        if as_of.tzinfo
        else as_of.replace(tzinfo=timezone.utc)
    )


def _lists_to_tuples(values: dict) -> dict:
    return {name: tuple(v) if isinstance(v, list) else v for name, v in values.items()}
