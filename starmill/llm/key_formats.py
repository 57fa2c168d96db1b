"""Detect private keys and signed tokens by parsing their decoded bytes.

Each classifier accepts untrusted input and returns a label only if the entire structure is valid.
"""

from __future__ import annotations

import base64
import json
import re

# ASN.1 tags used in key encodings (ITU-T X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30

# DER-encoded OIDs of key algorithms (RFC 8017, 3279, 5480 and 8410), followed by the OID prefixes
# of the password-based encryption schemes in PKCS #5 and PKCS #12.
_KEY_ALGORITHMS = {
    "2a864886f70d010101": "rsa",
    "2a864886f70d01010a": "rsa",
    "2a8648ce380401": "dsa",
    "2a8648ce3d0201": "ec",
    "2b656e": "x25519",
    "2b656f": "x448",
    "2b6570": "ed25519",
    "2b6571": "ed448",
}
_ENCRYPTION_SCHEMES = ("2a864886f70d0105", "2a864886f70d010c01")
_SCALAR_BYTES = {"x25519": 32, "x448": 56, "ed25519": 32, "ed448": 57}

# Valid signature sizes for each JSON Web Signature algorithm (RFC 7518 and 8037).
_SIGNATURE_BYTES = {
    **{f"HS{bits}": (bits // 8,) for bits in (256, 384, 512)},
    **{
        f"{padding}S{bits}": range(128, 1025)
        for padding in "RP"
        for bits in (256, 384, 512)
    },
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
}

# OpenPGP (RFC 9580): the secret key packet type, the number of public key MPIs for RSA, Elgamal
# and DSA, the named-curve algorithms, and the public key sizes of the remaining algorithms.
_SECRET_KEY_PACKET = 5
_PUBLIC_KEY_MPI_COUNTS = {1: 2, 2: 2, 3: 2, 16: 3, 17: 4}
_NAMED_CURVE_ALGORITHMS = (18, 19, 22)
_PUBLIC_KEY_BYTES = {25: 32, 26: 56, 27: 32, 28: 57}

# Block sizes of the ciphers that can appear in an encrypted PEM key's DEK-Info header (RFC 1423).
_BLOCK_BYTES = {"AES": 16, "ARIA": 16, "CAMELLIA": 16, "DES": 8, "IDEA": 8, "SEED": 16}
_MIN_ENCRYPTED_BYTES = 48

_OPENSSH_MAGIC = b"openssh-key-v1\0"
_URL_SAFE = str.maketrans("-_", "+/")


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes if invalid."""
    unpadded = text.rstrip("=").translate(_URL_SAFE)
    try:
        return base64.b64decode(unpadded + "=" * (-len(unpadded) % 4), validate=True)
    except ValueError:
        return b""


def classify_private_key(data: bytes) -> str | None:
    """Return the key type if all of ``data`` parses as a private key, otherwise None."""
    for classifier in (
        _classify_der_key,
        _classify_openssh_key,
        _classify_openpgp_key,
        _classify_jwk,
    ):
        try:
            if key_type := classifier(data):
                return f"{key_type}_private_key"
        except ValueError:
            continue
    return None


def classify_encrypted_key(headers: str, data: bytes) -> str | None:
    """Return the key type if the IV and ``data`` lengths match the cipher in the PEM ``headers``."""
    dek_info = re.search(
        r"DEK-Info: ([A-Z]+)(?:-[A-Z0-9]+)?-CBC,([0-9A-Fa-f]+)", headers
    )
    block_size = _BLOCK_BYTES.get(dek_info[1]) if dek_info else None
    matches_cipher = (
        block_size
        and len(dek_info[2]) == 2 * block_size
        and len(data) % block_size == 0
    )
    return (
        "encrypted_private_key"
        if matches_cipher and len(data) >= _MIN_ENCRYPTED_BYTES
        else None
    )


def count_jwt_parts(parts: list[str]) -> int:
    """Count the leading dot-separated parts that form a JWT: 3 for JWS, 5 for JWE, otherwise 0."""
    header = _parse_json_object(decode_base64(parts[0]))
    algorithm = header.get("alg")
    if not isinstance(algorithm, str) or len(parts) < 3:
        return 0
    if "enc" in header:
        sizes = [len(decode_base64(part)) for part in parts[2:5]]
        return (
            5
            if len(sizes) == 3 and sizes[0] in (12, 16) and sizes[2] in (16, 24, 32)
            else 0
        )
    is_signed = len(decode_base64(parts[2])) in _SIGNATURE_BYTES.get(algorithm, ())
    return 3 if is_signed and (decode_base64(parts[1]) or not parts[1]) else 0


def is_basic_auth(data: bytes) -> bool:
    """Check whether ``data`` is a printable ``user:password`` pair, as in HTTP Basic auth."""
    user, _, password = data.partition(b":")
    return bool(user and password) and data.isascii() and data.decode().isprintable()


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    """Parse all of ``data`` as DER elements and return their ``(tag, content)`` pairs."""
    elements, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length >= 0x80:
            num_length_bytes = length - 0x80
            length = int.from_bytes(data[offset : offset + num_length_bytes])
            offset += num_length_bytes
            if length < 0x80:
                raise ValueError("A length is not in its shortest form.")
        if offset + length > len(data):
            raise ValueError("An element is longer than what holds it.")
        elements.append((tag, data[offset : offset + length]))
        offset += length
    return elements


def _parse_der_content(data: bytes, expected_tag: int) -> bytes:
    ((tag, content),) = _parse_der_elements(data)
    if tag != expected_tag:
        raise ValueError("Unexpected element.")
    return content


def _classify_der_key(data: bytes) -> str | None:
    """Classify a DER private key in traditional, PKCS #8 or encrypted PKCS #8 format."""
    tags, fields = zip(*_parse_der_elements(_parse_der_content(data, _SEQUENCE)))
    if tags == (_SEQUENCE, _OCTETS):
        is_encrypted = _parse_algorithm_oid(fields[0]).startswith(_ENCRYPTION_SCHEMES)
        return (
            "encrypted"
            if is_encrypted and len(fields[1]) >= _MIN_ENCRYPTED_BYTES
            else None
        )
    if tags[:3] != (_INTEGER, _SEQUENCE, _OCTETS):
        return _classify_traditional_der_key(data)
    algorithm = _KEY_ALGORITHMS.get(_parse_algorithm_oid(fields[1]))
    if algorithm in _SCALAR_BYTES:
        is_valid_key = (
            len(_parse_der_content(fields[2], _OCTETS)) == _SCALAR_BYTES[algorithm]
        )
    elif algorithm == "dsa":
        is_valid_key = len(_parse_der_content(fields[2], _INTEGER)) >= 16
    else:
        is_valid_key = _classify_traditional_der_key(fields[2]) == algorithm
    return algorithm if is_valid_key else None


def _classify_traditional_der_key(data: bytes) -> str | None:
    tags, fields = zip(*_parse_der_elements(_parse_der_content(data, _SEQUENCE)))
    if tags[:2] == (_INTEGER, _OCTETS):
        return "ec" if fields[0] == b"\1" and 20 <= len(fields[1]) <= 66 else None
    version, *key_params = map(int.from_bytes, fields)
    if version or not all(key_params):
        return None
    if tags == (_INTEGER,) * 9:
        modulus, _, _, p, q = key_params[:5]
        return "rsa" if modulus == p * q else None
    if tags == (_INTEGER,) * 6:
        p, q = key_params[:2]
        return "dsa" if p % q == 1 else None
    return None


def _parse_algorithm_oid(identifier: bytes) -> str:
    (tag, content), *_ = _parse_der_elements(identifier)
    return content.hex() if tag == _OBJECT_ID else ""


def _classify_openssh_key(data: bytes) -> str | None:
    """Detect an OpenSSH key: cipher, KDF name and options, key count, public and private keys."""
    if not data.startswith(_OPENSSH_MAGIC):
        return None
    (cipher, _, _), rest = _parse_ssh_strings(data[len(_OPENSSH_MAGIC) :], 3)
    (_, private_blob), rest = _parse_ssh_strings(rest[4:], 2)
    if cipher != b"none":
        return "openssh" if private_blob and len(rest) in (0, 16) else None
    return (
        "openssh"
        if not rest and len(private_blob) > 8 and private_blob[:4] == private_blob[4:8]
        else None
    )


def _parse_ssh_strings(data: bytes, count: int) -> tuple[list[bytes], bytes]:
    strings = []
    for _ in range(count):
        end = 4 + int.from_bytes(data[:4])
        if end > len(data):
            raise ValueError("A string is longer than what holds it.")
        strings.append(data[4:end])
        data = data[end:]
    return strings, data


def _classify_openpgp_key(data: bytes) -> str | None:
    """Detect a leading OpenPGP secret key packet with a complete public key and data after it."""
    (packet_type, body), *_ = _parse_openpgp_packets(data)
    version, _, _, _, _, algorithm = body[:6]
    if packet_type != _SECRET_KEY_PACKET or version not in (4, 5, 6):
        return None
    # Versions 5 and 6 prefix the public key material with its length.
    key_material = body[6 if version == 4 else 10 :]
    if algorithm in _PUBLIC_KEY_MPI_COUNTS:
        secret = _skip_mpis(key_material, _PUBLIC_KEY_MPI_COUNTS[algorithm])
    elif algorithm in _NAMED_CURVE_ALGORITHMS:
        secret = _skip_mpis(key_material[1 + int.from_bytes(key_material[:1]) :], 1)
    else:
        secret = key_material[_PUBLIC_KEY_BYTES.get(algorithm, len(key_material)) :]
    return "openpgp" if secret else None


def _parse_openpgp_packets(data: bytes) -> list[tuple[int, bytes]]:
    """Parse all of ``data`` as old- or new-format packets and return ``(type, body)`` pairs."""
    packets, offset = [], 0
    while offset < len(data):
        header, length_byte = data[offset : offset + 2]
        if header < 0x80:
            raise ValueError("A packet does not start with a header.")
        if header < 0xC0:
            packet_type = header >> 2 & 0x0F
            body_start = offset + 1 + (1 << (header & 3))
            length = int.from_bytes(data[offset + 1 : body_start])
        else:
            packet_type = header & 0x3F
            body_start = offset + (
                2 if length_byte < 192 else 3 if length_byte < 255 else 6
            )
            base_length = (
                length_byte
                if length_byte < 192
                else 192 + 256 * (length_byte - 192) if length_byte < 255 else 0
            )
            length = base_length + int.from_bytes(data[offset + 2 : body_start])
        offset = body_start + length
        if offset > len(data):
            raise ValueError("A packet is longer than what holds it.")
        packets.append((packet_type, data[body_start:offset]))
    return packets


def _skip_mpis(data: bytes, count: int) -> bytes:
    """Return the bytes after ``count`` multiprecision integers, each prefixed by its bit length."""
    for _ in range(count):
        bits = int.from_bytes(data[:2])
        end = 2 + (bits + 7) // 8
        if not bits or int.from_bytes(data[2:end]).bit_length() != bits:
            raise ValueError("A number is not as long as it says.")
        data = data[end:]
    return data


def _classify_jwk(data: bytes) -> str | None:
    jwk = _parse_json_object(data)
    secret = jwk.get("k" if jwk.get("kty") == "oct" else "d")
    is_private = (
        "kty" in jwk and isinstance(secret, str) and len(decode_base64(secret)) >= 16
    )
    return "jwk" if is_private else None


def _parse_json_object(data: bytes) -> dict:
    try:
        return json.loads(data.decode()) if data.startswith(b"{") else {}
    except (ValueError, RecursionError):
        return {}
