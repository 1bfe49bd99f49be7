"""Declarations of the three feeds that come in and the four star tables that go out."""

from dataclasses import dataclass
from enum import Enum, auto

# Costs and treatment minutes are held exactly, so that sums do not depend on row order.
AMOUNT = "decimal(28,9)"
AMOUNT_SUM = "decimal(38,9)"
AMOUNT_MEAN = "decimal(32,13)"


class Form(Enum):
    """How the text of a field is to be read."""

    ID = auto()
    NUMBER = auto()
    DATE = auto()
    TIME = auto()
    FLAG = auto()
    TEXT = auto()
    STRIPPED_TEXT = auto()


_TYPE_OF_FORM = {
    Form.ID: "bigint",
    Form.NUMBER: AMOUNT,
    Form.DATE: "date",
    Form.TIME: "timestamp_ntz",
    Form.FLAG: "boolean",
    Form.TEXT: "string",
    Form.STRIPPED_TEXT: "string",
}


@dataclass(frozen=True)
class Field:
    """A column. ``parent`` names the table whose key it points to."""

    name: str
    form: Form
    required: bool = False
    parent: str | None = None

    @property
    def exact_type(self) -> str:
        """The type that holds the value without loss, as in Silver."""
        return _TYPE_OF_FORM[self.form]

    @property
    def declared_type(self) -> str:
        """The type that the Gold warehouse declares."""
        return self.exact_type


@dataclass(frozen=True, kw_only=True)
class Measure(Field):
    """A number that Gold narrows to ``digits`` digits, two of them decimals."""

    form: Form = Form.NUMBER
    held_as: str = AMOUNT
    digits: int

    @property
    def exact_type(self) -> str:
        return self.held_as

    @property
    def declared_type(self) -> str:
        return f"decimal({self.digits},2)"


@dataclass(frozen=True)
class Table:
    """A feed or a star table. Its first field is its key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def parent_key(self) -> str:
        """The field by which a feed with one parent points to it."""
        (name,) = (field.name for field in self.fields if field.parent)
        return name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def exact_schema(self) -> str:
        return ", ".join(f"{field.name} {field.exact_type}" for field in self.fields)

    @property
    def declared_schema(self) -> str:
        return ", ".join(f"{field.name} {field.declared_type}" for field in self.fields)

    @property
    def raw_schema(self) -> str:
        """The layout of a delivered feed: its place in the source order, text, arrival time."""
        text = ", ".join(f"{name} string" for name in self.columns)
        return f"row_seq bigint, {text}, received_at timestamp_ntz"


PATIENTS = Table(
    "patients",
    (
        Field("patient_id", Form.ID, required=True),
        Field("patient_name", Form.STRIPPED_TEXT, required=True),
        Field("dob", Form.DATE, required=True),
        Field("gender", Form.STRIPPED_TEXT),
    ),
)
APPOINTMENTS = Table(
    "appointments",
    (
        Field("appointment_id", Form.ID, required=True),
        Field("patient_id", Form.ID, required=True, parent="patients"),
        Field("doctor_id", Form.ID, required=True),
        Field("start_time", Form.TIME, required=True),
        Field("end_time", Form.TIME, required=True),
    ),
)
TREATMENTS = Table(
    "treatments",
    (
        Field("treatment_id", Form.ID, required=True),
        Field("appointment_id", Form.ID, required=True, parent="appointments"),
        Field("treatment_type", Form.TEXT, required=True),
        Field("duration_minutes", Form.NUMBER, required=True),
        Field("cost", Form.NUMBER, required=True),
    ),
)
FEEDS = (PATIENTS, APPOINTMENTS, TREATMENTS)

DIM_PATIENT = Table(
    "dim_patient",
    (
        Field("patient_id", Form.ID, required=True),
        Field("patient_name", Form.TEXT, required=True),
        Field("dob", Form.DATE),
        Field("gender", Form.TEXT),
        Field("is_frequent_visitor", Form.FLAG),
        Field("signup_month", Form.TEXT),
    ),
)
DIM_DOCTOR = Table(
    "dim_doctor",
    (
        Field("doctor_id", Form.ID, required=True),
        Field("doctor_name", Form.TEXT),
    ),
)
DIM_APPOINTMENT = Table(
    "dim_appointment",
    (
        Field("appointment_id", Form.ID, required=True),
        Field("patient_id", Form.ID, required=True, parent="dim_patient"),
        Field("doctor_id", Form.ID, required=True, parent="dim_doctor"),
        Field("start_time", Form.TIME, required=True),
        Field("end_time", Form.TIME, required=True),
        Measure("visit_duration_minutes", held_as="double", digits=10),
        Measure("total_treatment_cost", held_as=AMOUNT_SUM, digits=12),
        Measure("avg_treatment_cost", held_as=AMOUNT_MEAN, digits=12),
        Field("treatment_count", Form.ID),
        Measure("total_treatment_duration", held_as=AMOUNT_SUM, digits=10),
        Field("appointment_month", Form.TEXT),
        Field("has_overlap", Form.FLAG),
    ),
)
FACT_TREATMENT = Table(
    "fact_treatment",
    (
        Field("treatment_id", Form.ID, required=True),
        Field("appointment_id", Form.ID, required=True, parent="dim_appointment"),
        Field("treatment_type", Form.TEXT),
        Measure("duration_minutes", digits=10),
        Measure("cost", digits=12),
        Field("is_high_cost_outlier", Form.FLAG),
        Field("load_timestamp", Form.TIME),
    ),
)
# Parents come before their children.
STAR_TABLES = (DIM_PATIENT, DIM_DOCTOR, DIM_APPOINTMENT, FACT_TREATMENT)

RUN_COUNTERS = (
    "rows_extracted",
    "rows_transformed",
    "rows_loaded",
    "invalid_records",
    "duplicates_removed",
    "orphan_appointments",
    "orphan_treatments",
    "cascaded_treatments",
)
