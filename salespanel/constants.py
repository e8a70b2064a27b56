"""Values the loaders and reports must agree on.

These mirror the layout of the landed files: the id column names used in the
header row, the tokens that mean "no value" in a period cell, and the label
of the total row of a cross-tab.
"""

# Raw id column headers of a landed file: brand, model, price.
ID_HEADER = ("汽车品牌", "车型", "售价")

# A leading byte-order mark some collectors write before the first header.
BYTE_ORDER_MARK = "\ufeff"

# Period cells holding one of these exact texts are missing values (read as 0).
MISSING_TOKENS = ("NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Label of the total row in cross-tabs.
TOTAL_LABEL = "Total"

MONTHLY = "monthly"
WEEKLY = "weekly"

# Outcomes of the file checks, in the order they are applied.
NO_LINES = "no_lines"
BAD_ID_HEADER = "bad_id_header"
BAD_PERIOD_HEADER = "bad_period_header"
RAGGED_LINE = "ragged_line"
BAD_CELL = "bad_cell"
