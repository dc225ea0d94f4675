"""Raw table readers with declared schemas, latest-delivery selection, validated landing of
weather, traits and yields, CSV exchange and NumPy array ingest."""
