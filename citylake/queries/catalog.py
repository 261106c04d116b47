"""Registry of query functions by name, used by the CLI."""

import inspect

from citylake.queries import air, audit, bikes, cross, models, streams, weather

QUERIES = {
    name: function
    for module in (weather, bikes, air, cross, audit, streams, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
