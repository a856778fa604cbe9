"""Raw table readers: declared schemas, event decoding and manually maintained reference CSVs."""
