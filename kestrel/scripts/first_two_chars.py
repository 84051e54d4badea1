"""Keep the first two characters of the value behind the first tab of every
input line; the key in front of it passes through unchanged.  Writes exactly
one output line per input line.  Used as an external TRANSFORM program over
standard input and output."""
import sys

for line in sys.stdin:
    key, tab, value = line.rstrip("\n").partition("\t")
    sys.stdout.write(key + tab + (value if value == "\\N" else value[:2]) + "\n")
