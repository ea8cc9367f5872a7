"""bronzeflow: Spark jobs that land raw retail data as typed bronze tables.

Sources are paged cart API responses, user profile JSON files and online-retail
CSV exports.  Each is validated strictly, flattened into parent and child
tables, and published as one all-or-nothing batch.  Silver jobs merge, dedupe
and historise the bronze data; analytics jobs report on it.
"""

__all__ = ["schemas", "session"]
