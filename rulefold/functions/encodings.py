"""Strict decoding: input that is invalid in its encoding yields null and is never repaired."""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8 = "UTF-8"

# Match complete code units with paired surrogates. Each input character represents one byte.
_VALID_UTF_16 = {
    "UTF-16LE": r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z",
    "UTF-16BE": r"(?s)\A(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+\z",
}


def decoded(content: Column, encoding: str) -> Column:
    """Decode bytes from UTF-8, UTF-16LE, UTF-16BE or any single-byte encoding."""
    codec_name = codecs.lookup(encoding).name.upper().replace("16-", "16")
    if codec_name == UTF_8:
        return F.try_validate_utf8(content.cast("string"))
    latin1_text = F.decode(content, "ISO-8859-1")
    if codec_name in _VALID_UTF_16:
        return F.when(
            latin1_text.rlike(_VALID_UTF_16[codec_name]), F.decode(content, codec_name)
        )

    decoding_table = _build_decoding_table(encoding)
    replacements = {
        chr(byte): char for byte, char in decoding_table.items() if char != chr(byte)
    }
    invalid_pattern = "[^" + "".join(rf"\x{byte:02X}" for byte in decoding_table) + "]"
    text = F.translate(
        latin1_text, "".join(replacements), "".join(replacements.values())
    )
    return F.when(~latin1_text.rlike(invalid_pattern), text)


def strip_bom(text: Column) -> Column:
    return F.regexp_replace(text, r"\A\x{FEFF}", "")


def _build_decoding_table(encoding: str) -> dict[int, str]:
    decoder_cls = codecs.getincrementaldecoder(encoding)
    byte_to_char = {
        byte: decoder_cls("replace").decode(bytes([byte])) for byte in range(256)
    }
    if not all(byte_to_char.values()):
        raise ValueError(
            f"{encoding} is not UTF-8, UTF-16LE, UTF-16BE or a single-byte encoding"
        )
    return {
        byte: char
        for byte, char in byte_to_char.items()
        if char != "\N{REPLACEMENT CHARACTER}"
    }
