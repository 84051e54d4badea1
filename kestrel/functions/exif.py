"""A small EXIF reader for JPEG bytes, used per file inside Arrow batches.

It walks the JPEG segments up to the start of the image data, finds the
``Exif`` APP1 segment and decodes the TIFF directories it holds: the main
image directory (IFD0) and the EXIF sub-directory it points to, in either
byte order.  Tags of the sub-directory win over IFD0 on a clash.

``read_exif`` and ``read_all_tags`` never raise: they return ``(tags,
error)`` where ``tags`` is empty for a JPEG without EXIF and ``error`` is
text for an empty, non-JPEG or cut-off file.  ``read_all_tags`` also decodes
the GPS directory and names every tag.
"""

from __future__ import annotations

import struct

# TIFF field types: size in bytes of one value.
TYPE_SIZES = {1: 1, 2: 1, 3: 2, 4: 4, 5: 8, 6: 1, 7: 1, 8: 2, 9: 4, 10: 8, 11: 4, 12: 8}

# Names of common TIFF and EXIF tags, from the published EXIF specification.
TAG_NAMES = {
    0x0100: "ImageWidth", 0x0101: "ImageLength", 0x0102: "BitsPerSample", 0x0103: "Compression",
    0x0106: "PhotometricInterpretation", 0x010E: "ImageDescription", 0x010F: "Make", 0x0110: "Model",
    0x0112: "Orientation", 0x0115: "SamplesPerPixel", 0x011A: "XResolution", 0x011B: "YResolution",
    0x0128: "ResolutionUnit", 0x0131: "Software", 0x0132: "DateTime", 0x013B: "Artist",
    0x0213: "YCbCrPositioning", 0x8298: "Copyright", 0x8769: "ExifOffset", 0x8825: "GPSInfo",
    0x829A: "ExposureTime", 0x829D: "FNumber", 0x8822: "ExposureProgram", 0x8827: "ISOSpeedRatings",
    0x9000: "ExifVersion", 0x9003: "DateTimeOriginal", 0x9004: "DateTimeDigitized",
    0x9201: "ShutterSpeedValue", 0x9202: "ApertureValue", 0x9204: "ExposureBiasValue",
    0x9207: "MeteringMode", 0x9209: "Flash", 0x920A: "FocalLength", 0x927C: "MakerNote",
    0x9286: "UserComment", 0xA001: "ColorSpace", 0xA002: "ExifImageWidth", 0xA003: "ExifImageHeight",
    0xA403: "WhiteBalance",
}

# Names of the GPS directory's tags, from the published EXIF specification.
GPS_TAG_NAMES = {
    0x00: "GPSVersionID", 0x01: "GPSLatitudeRef", 0x02: "GPSLatitude", 0x03: "GPSLongitudeRef",
    0x04: "GPSLongitude", 0x05: "GPSAltitudeRef", 0x06: "GPSAltitude", 0x07: "GPSTimeStamp",
    0x08: "GPSSatellites", 0x09: "GPSStatus", 0x0A: "GPSMeasureMode", 0x0B: "GPSDOP",
    0x0C: "GPSSpeedRef", 0x0D: "GPSSpeed", 0x0E: "GPSTrackRef", 0x0F: "GPSTrack",
    0x10: "GPSImgDirectionRef", 0x11: "GPSImgDirection", 0x12: "GPSMapDatum", 0x1D: "GPSDateStamp",
}

EXIF_POINTER = 0x8769
GPS_POINTER = 0x8825
MAKE = 0x010F
DATETIME = 0x0132
EXPOSURE_TIME = 0x829A
EXIF_WIDTH = 0xA002
EXIF_HEIGHT = 0xA003
ORIENTATION = 0x0112


class ExifError(ValueError):
    """The bytes are not a readable JPEG/EXIF structure."""


def _ifd(tiff: bytes, offset: int, order: str) -> tuple[dict[int, object], int | None]:
    if offset + 2 > len(tiff):
        raise ExifError("directory offset beyond the EXIF block")
    (count,) = struct.unpack_from(order + "H", tiff, offset)
    end = offset + 2 + 12 * count
    if end > len(tiff):
        raise ExifError("directory runs past the EXIF block")
    tags: dict[int, object] = {}
    for i in range(count):
        tag, typ, n = struct.unpack_from(order + "HHI", tiff, offset + 2 + 12 * i)
        size = TYPE_SIZES.get(typ)
        if size is None:
            continue
        field = offset + 2 + 12 * i + 8
        total = size * n
        if total > 4:
            (field,) = struct.unpack_from(order + "I", tiff, field)
            if field + total > len(tiff):
                raise ExifError(f"value of tag 0x{tag:04X} runs past the EXIF block")
        raw = tiff[field:field + total]
        tags[tag] = _decode(raw, typ, n, order)
    return tags, end


def _decode(raw: bytes, typ: int, n: int, order: str) -> object:
    if typ == 2:
        return raw.split(b"\x00", 1)[0].decode("latin-1")
    if typ in (1, 7):
        return raw
    if typ in (5, 10):
        fmt = order + ("II" if typ == 5 else "ii") * n
        nums = struct.unpack(fmt, raw)
        pairs = [(nums[2 * k], nums[2 * k + 1]) for k in range(n)]
        return pairs[0] if n == 1 else tuple(pairs)
    fmt = {3: "H", 4: "I", 6: "b", 8: "h", 9: "i", 11: "f", 12: "d"}[typ]
    values = struct.unpack(order + fmt * n, raw)
    return values[0] if n == 1 else values


def parse_gps(tiff: bytes) -> dict[int, object]:
    """Tags of the GPS directory that IFD0 points to, or {} when there is none."""
    order = {b"II": "<", b"MM": ">"}.get(tiff[:2])
    if order is None or len(tiff) < 8:
        return {}
    _, first = struct.unpack_from(order + "HI", tiff, 2)
    main, _ = _ifd(tiff, first, order)
    pointer = main.get(GPS_POINTER)
    if not isinstance(pointer, int):
        return {}
    gps, _ = _ifd(tiff, pointer, order)
    return gps


def parse_tiff(tiff: bytes) -> dict[int, object]:
    """Tags of IFD0 and of the EXIF sub-directory (the latter wins)."""
    if len(tiff) < 8:
        raise ExifError("EXIF block shorter than its header")
    order = {b"II": "<", b"MM": ">"}.get(tiff[:2])
    if order is None:
        raise ExifError("unknown byte order")
    magic, first = struct.unpack_from(order + "HI", tiff, 2)
    if magic != 42:
        raise ExifError("bad TIFF magic number")
    tags, _ = _ifd(tiff, first, order)
    pointer = tags.get(EXIF_POINTER)
    if isinstance(pointer, int) and pointer != first:
        sub, _ = _ifd(tiff, pointer, order)
        tags.update(sub)
    return tags


def read_exif(content: bytes | None) -> tuple[dict[int, object], str | None]:
    """(tags, error) for the bytes of one file: IFD0 and EXIF sub-directory tags."""
    try:
        return _read_exif(content), None
    except ExifError as err:
        return {}, str(err)
    except (struct.error, IndexError, KeyError) as err:
        return {}, f"malformed EXIF: {err}"


def read_all_tags(content: bytes | None) -> tuple[dict[str, str], str | None]:
    """(name -> value text, error) for every tag of one file: IFD0, the EXIF
    sub-directory and the GPS directory (named with a ``GPS`` prefix)."""
    try:
        tiff = _exif_block(content)
        if tiff is None:
            return {}, None
        tags = {tag_name(t): tag_text(v) for t, v in sorted(parse_tiff(tiff).items())}
        for t, v in sorted(parse_gps(tiff).items()):
            tags[GPS_TAG_NAMES.get(t, f"GPS{t}")] = tag_text(v)
        return tags, None
    except ExifError as err:
        return {}, str(err)
    except (struct.error, IndexError, KeyError) as err:
        return {}, f"malformed EXIF: {err}"


def _read_exif(content: bytes | None) -> dict[int, object]:
    tiff = _exif_block(content)
    return {} if tiff is None else parse_tiff(tiff)


def _exif_block(content: bytes | None) -> bytes | None:
    """The TIFF block of the Exif APP1 segment, None when the JPEG has none."""
    if not content:
        raise ExifError("empty file")
    if content[:2] != b"\xff\xd8":
        raise ExifError("not a JPEG file")
    pos, size, tiff = 2, len(content), None
    while pos < size:
        if content[pos] != 0xFF:
            raise ExifError(f"no segment marker at byte {pos}")
        while pos < size and content[pos] == 0xFF:
            pos += 1
        if pos >= size:
            break
        marker = content[pos]
        pos += 1
        if marker in (0xD8, 0x01) or 0xD0 <= marker <= 0xD7:
            continue
        if marker == 0xD9:
            return tiff
        if marker == 0xDA:  # image data; it holds no end marker, but other data may follow one
            if content.find(b"\xff\xd9", pos) < 0:
                raise ExifError("file ends before the end of the image")
            return tiff
        if pos + 2 > size:
            raise ExifError("file ends inside a segment header")
        (length,) = struct.unpack_from(">H", content, pos)
        if length < 2 or pos + length > size:
            raise ExifError(f"file ends inside segment 0x{marker:02X}")
        body = content[pos + 2:pos + length]
        if marker == 0xE1 and tiff is None and body[:6] == b"Exif\x00\x00":
            tiff = body[6:]
        pos += length
    raise ExifError("file ends before the image data")


def tag_text(value: object) -> str:
    """A tag value as text: rationals as n/d, sequences comma-separated."""
    if isinstance(value, bytes):
        text = value.rstrip(b"\x00")
        return text.decode("ascii") if text.isascii() and text.decode("ascii").isprintable() else value.hex()
    if isinstance(value, tuple) and len(value) == 2 and all(isinstance(v, int) for v in value):
        return f"{value[0]}/{value[1]}"
    if isinstance(value, tuple):
        return ", ".join(tag_text(v) for v in value)
    return str(value)


def tag_name(tag: int) -> str:
    """The standard name of a tag, or its number when it has none here."""
    return TAG_NAMES.get(tag, str(tag))
