"""Reports on the layers. Each takes and returns a DataFrame; strings are matched exactly and duplicates are counted."""
