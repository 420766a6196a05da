"""The serving catalog: one denormalized row per film or series, localized in Portuguese."""
