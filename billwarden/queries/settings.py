"""Fixed parameters that make query results reproducible."""

from datetime import UTC, date, datetime

from billwarden.services.mail import Addresses

CHECKED_AT = datetime(2023, 11, 1, 6, tzinfo=UTC)
ADDRESSES = Addresses(
    sender="checks@invoices.example", recipient="payables@invoices.example"
)
SEED = 42

# Models are trained on data up to these cutoffs and applied to the remaining data.
INVOICE_CUTOFF = datetime(2023, 9, 1, tzinfo=UTC)
HISTORY_CUTOFF = datetime(2023, 10, 1, tzinfo=UTC)
LAST_TRAINING_DAY = date(2023, 9, 30)
