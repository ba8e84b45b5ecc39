"""optscreen: a PySpark engine that screens stock-option trade ideas.

Captured report pages (credit spreads, covered calls, short puts) are turned
into typed rows, kept only where the ticker is liquid, unusually active and
profitable, numbered, and published as whole-table replacements. The
fundamentals that decide "profitable" come from a cache that is refreshed in
bulk from stored provider answers.

Every step is a ``DataFrame -> DataFrame`` function; only the modules in
``optscreen.sources`` read or write storage.
"""

from optscreen.config import DEFAULT_AS_OF, ScreenParams, as_of_timestamp

__all__ = ["DEFAULT_AS_OF", "ScreenParams", "as_of_timestamp"]
