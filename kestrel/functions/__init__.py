"""Column functions evaluated inside the JVM (temperature units, tokenizers,
text normalisation, arrays and maps, epoch time), plus two small per-record
readers used inside Arrow batches (EXIF blocks and CSV lines)."""
