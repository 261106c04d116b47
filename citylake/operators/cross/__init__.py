"""Cross-feed operators that combine weather, air quality and bike usage."""
