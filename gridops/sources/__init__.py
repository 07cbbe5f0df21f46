"""Table readers with declared schemas, and the events grid source."""

from gridops.sources.events_grid import event_bounds, event_cells, load_events
from gridops.sources.tables import SCHEMAS, read_marks_stream, read_table, table_path

__all__ = ["SCHEMAS", "event_bounds", "event_cells", "load_events", "read_marks_stream", "read_table", "table_path"]
