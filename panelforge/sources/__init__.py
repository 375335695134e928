"""Raw inputs: table readers, text scanners and file inventories."""
