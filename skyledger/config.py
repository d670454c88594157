"""Business constants of the flight-punctuality model, kept in one place.

The thresholds are per-client choices (a carrier may measure punctuality at
15 or at 5 minutes), so operators take them as arguments and default to the
values below.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# A leg is on time when its delay is at most this many whole minutes.
ON_TIME_THRESHOLD_MIN = 15

# Delays outside this closed range (minutes) are treated as data errors.
PLAUSIBLE_DELAY_MIN = -120
PLAUSIBLE_DELAY_MAX = 1440

# Airport codes with these prefixes are Brazilian, whatever the registry says.
BRAZIL_AIRPORT_PATTERN = "^S[BDIJNSW]"
COUNTRY_BRAZIL = "Brasil"
COUNTRY_ABROAD = "Exterior"

# Flight status values.
STATUS_COMPLETED = "REALIZADO"
STATUS_CANCELLED = "CANCELADO"

# Line types grouped into flight scope.
DOMESTIC_LINE_TYPES = ("N", "C")
INTERNATIONAL_LINE_TYPES = ("I", "G")
SCOPE_DOMESTIC = "Domestico"
SCOPE_INTERNATIONAL = "Internacional"
SCOPE_UNKNOWN = "Nao classificado"

# Weekday names in Portuguese, Sunday first (Spark's dayofweek 1 to 7).
WEEKDAY_NAMES = ("domingo", "segunda", "terca", "quarta", "quinta", "sexta", "sabado")

# Fallback labels for codes that no registry or seed knows.
UNKNOWN_AIRLINE_PREFIX = "COMPANHIA NAO CADASTRADA ("
UNKNOWN_CODE_PREFIX = "Codigo nao catalogado ("
UNKNOWN_AIRPORT_PREFIX = "AEROPORTO FORA DO CADASTRO ANAC ("

# Registry status values that mean "active".
AIRLINE_ACTIVE = "ATIVA"
AIRPORT_ACTIVE = "ATIVO"

# Labels for the registry each airline row came from.
REGISTRY_NATIONAL = "nacional"
REGISTRY_FOREIGN = "estrangeira"

# Code-seed domains.
DOMAIN_AUTH = "auth_code"
DOMAIN_LINE = "line_type"

# Sentinels the flight files use for "no value".
NULL_TIME_TEXT = "null"
NO_REASON_TEXT = "N/A"

# Placeholder source for lineage edges that read files rather than tables.
FILE_SOURCE_LABEL = "(arquivo no volume)"

# The eleven typed columns that identify a flight leg (it has no natural key).
LEG_KEY = (
    "airline",
    "flight_no",
    "auth_code",
    "line_type",
    "origin",
    "dest",
    "sched_dep",
    "actual_dep",
    "sched_arr",
    "actual_arr",
    "status",
)

# The four time columns of a flight leg.
TIME_COLUMNS = ("sched_dep", "actual_dep", "sched_arr", "actual_arr")

# Headers of the monthly flight files, in file order, and our column names.
FLIGHT_FILE_HEADERS = (
    ("ICAO Empresa Aérea", "airline"),
    ("Número Voo", "flight_no"),
    ("Código Autorização (DI)", "auth_code"),
    ("Código Tipo Linha", "line_type"),
    ("ICAO Aeródromo Origem", "origin"),
    ("ICAO Aeródromo Destino", "dest"),
    ("Partida Prevista", "sched_dep"),
    ("Partida Real", "actual_dep"),
    ("Chegada Prevista", "sched_arr"),
    ("Chegada Real", "actual_arr"),
    ("Situação Voo", "status"),
    ("Código Justificativa", "reason_code"),
)

# Headers of the airport registry file and our column names.
AIRPORT_FILE_HEADERS = (
    ("Código OACI", "icao"),
    ("CIAD", "ciad"),
    ("Nome", "name"),
    ("Município", "municipality"),
    ("UF", "state"),
    ("Município Servido", "served_municipality"),
    ("UF Servido", "served_state"),
    ("Latitude", "latitude"),
    ("Longitude", "longitude"),
    ("Altitude", "altitude"),
    ("Situação", "status"),
)

# Headers of both airline registry files and our column names.
AIRLINE_FILE_HEADERS = (
    ("ICAO", "icao"),
    ("Estrangeira", "iata_code"),
    ("Razao", "legal_name"),
    ("Servico", "service"),
    ("Cidade", "city"),
    ("UF", "state"),
    ("Ativa", "status"),
)


@dataclass(frozen=True)
class QualityRule:
    """A named row predicate. ``passes`` is a SQL expression over flagged flights;
    a NULL outcome counts as a failure."""

    order: int
    name: str
    passes: str


@dataclass(frozen=True)
class PunctualityPolicy:
    """Thresholds used when masking delays and deciding punctuality."""

    on_time_min: int = ON_TIME_THRESHOLD_MIN
    delay_min: int = PLAUSIBLE_DELAY_MIN
    delay_max: int = PLAUSIBLE_DELAY_MAX
    extra: dict = field(default_factory=dict)


DEFAULT_POLICY = PunctualityPolicy()
