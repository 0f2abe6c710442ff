-- The catalog, unchanged.
SELECT symbol, name, category, ordinal FROM instrument_list
