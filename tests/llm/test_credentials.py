# All keys, tokens and passwords in this file are synthetic test data, not real credentials.

import base64
import hashlib
import json
import random
import re
import textwrap

from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm import queries
from starmill.llm.credentials import find_secrets, redact_secrets
from starmill.llm.key_formats import classify_private_key
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)


def noise(size: int) -> bytes:
    return random.Random(size).randbytes(size)


def encode_der(tag: int, *contents: bytes) -> bytes:
    body = b"".join(contents)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + size + body


def integers(*numbers: int) -> list[bytes]:
    return [
        encode_der(2, number.to_bytes(number.bit_length() // 8 + 1))
        for number in numbers
    ]


def build_rsa_key(error: int = 0) -> bytes:
    p, q = 2**521 - 1, 2**607 - 1
    return encode_der(
        0x30, *integers(0, p * q + error, 65537, 3**500, p, q, 5**200, 7**200, 11**100)
    )


def build_pkcs8_key(algorithm: str, key: bytes) -> bytes:
    return encode_der(
        0x30,
        *integers(0),
        encode_der(0x30, encode_der(6, bytes.fromhex(algorithm))),
        encode_der(4, key),
    )


def build_openssh_key(check: bytes = b"same") -> bytes:
    def encode_strings(*values: bytes) -> bytes:
        return b"".join(len(value).to_bytes(4) + value for value in values)

    keys = encode_strings(noise(51), b"same" + check + noise(136))
    return (
        b"openssh-key-v1\0"
        + encode_strings(b"none", b"none", b"")
        + (1).to_bytes(4)
        + keys
    )


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def armour_key(
    key: bytes, label: str = "PRIVATE KEY", headers: str = "", trailer: str = ""
) -> str:
    body = f"{headers}{textwrap.fill(b64(key), 64)}\n{trailer}"
    return f"-----BEGIN {label}-----\n{body}-----END {label}-----"


def build_encrypted_pem(cipher: str, iv_size: int, size: int) -> str:
    headers = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: {cipher},{'A7' * iv_size}\n\n"
    return armour_key(noise(size), "RSA PRIVATE KEY", headers)


def encode_pgp_mpis(*numbers: int) -> bytes:
    length_value_pairs = ((number.bit_length(), number) for number in numbers)
    return b"".join(
        bits.to_bytes(2) + number.to_bytes((bits + 7) // 8)
        for bits, number in length_value_pairs
    )


def build_pgp_key(
    header: int, algorithm: int, public_key: bytes, secret=37, version=4
) -> bytes:
    body = bytes([version, 0, 0, 0, 1, algorithm]) + public_key + noise(secret)
    if header < 0xC0:
        size = len(body).to_bytes(2)
    else:
        size = (
            bytes([len(body)])
            if len(body) < 192
            else (len(body) - 192 + 0xC000).to_bytes(2)
        )
    return bytes([header]) + size + body + b"\xb4\x03Ann"


def armour_pgp_key(key: bytes) -> str:
    return armour_key(
        key, "PGP PRIVATE KEY BLOCK", "Comment: made-up, no use\n\n", "=Ab+9\n"
    )


def build_jwt(header: dict, *parts: bytes) -> str:
    encoded = map(base64.urlsafe_b64encode, (json.dumps(header).encode(), *parts))
    return ".".join(part.decode().rstrip("=") for part in encoded)


ED25519_KEY = build_pkcs8_key("2b6570", encode_der(4, noise(32)))
SIGNED_JWT = build_jwt({"alg": "HS256"}, b'{"sub": 1}', noise(32))
PRIVATE_JWK = json.dumps({"kty": "OKP", "d": b64(noise(32))}).encode()
PGP_RSA_MPIS = encode_pgp_mpis(2**2047 + 1, 65537)
PGP_KEY = build_pgp_key(0xC5, 22, b"\x09" + noise(9) + encode_pgp_mpis(2**262 + 1))
VALID_CREDENTIALS = [
    ("rsa_private_key", armour_key(build_rsa_key())),
    (
        "rsa_private_key",
        armour_key(build_pkcs8_key("2a864886f70d010101", build_rsa_key())).replace(
            "\n", "\\n"
        ),
    ),
    ("rsa_private_key", b64(armour_key(build_rsa_key()).encode())),
    ("rsa_private_key", textwrap.fill(b64(build_rsa_key()), 76)),
    (
        "ec_private_key",
        armour_key(encode_der(0x30, *integers(1), encode_der(4, noise(32)))),
    ),
    ("ed25519_private_key", b64(ED25519_KEY)),
    ("ed25519_private_key", ED25519_KEY.hex().upper()),
    ("ed25519_private_key", ED25519_KEY.hex(":")),
    ("openssh_private_key", armour_key(build_openssh_key())),
    ("openpgp_private_key", armour_pgp_key(PGP_KEY)),
    (
        "openpgp_private_key",
        armour_pgp_key(build_pgp_key(0x95, 1, PGP_RSA_MPIS)).replace("\n", "\r\n"),
    ),
    (
        "openpgp_private_key",
        b64(armour_pgp_key(build_pgp_key(0xC5, 1, PGP_RSA_MPIS)).encode()),
    ),
    (
        "openpgp_private_key",
        b64(build_pgp_key(0xC5, 27, (32).to_bytes(4) + noise(32), version=6)),
    ),
    ("encrypted_private_key", build_encrypted_pem("AES-128-CBC", 16, 1200)),
    (
        "encrypted_private_key",
        build_encrypted_pem("DES-EDE3-CBC", 8, 616).replace("\n", "\\n"),
    ),
    ("jwk_private_key", b64(PRIVATE_JWK)),
    ("jwk_private_key", PRIVATE_JWK.decode()),
    ("jwk_private_key", json.dumps({"k": b64(noise(16)), "kty": "oct"}, indent=2)),
    ("signed_token", SIGNED_JWT),
    (
        "encrypted_token",
        build_jwt({"alg": "dir", "enc": "A128GCM"}, b"", *map(noise, (12, 9, 16))),
    ),
]
INVALID_CREDENTIALS = [
    armour_key(build_rsa_key(error=2)),
    armour_key(build_rsa_key()[:-1]),
    armour_key(build_openssh_key(check=b"else")),
    armour_key(b"your key goes here"),
    armour_pgp_key(PGP_KEY[:-1]),
    armour_pgp_key(build_pgp_key(0x99, 1, PGP_RSA_MPIS)),
    armour_pgp_key(build_pgp_key(0x95, 1, PGP_RSA_MPIS, secret=0)),
    armour_pgp_key(build_pgp_key(0x95, 1, b"\x07" + PGP_RSA_MPIS[1:])),
    build_encrypted_pem("AES-128-CBC", 16, 1208),
    build_encrypted_pem("AES-128-CBC", 8, 1200),
    "-----BEGIN PRIVATE KEY-----\nComment: " * 20_000 + armour_key(b"no key"),
    b64(build_pkcs8_key("2b6570", encode_der(4, noise(31)))),
    b64(encode_der(0x30, *integers(2**521 - 1, 65537))),
    b64(noise(300)),
    json.dumps(
        {"keys": [{"kty": "OKP", "x": b64(noise(32))}, {"kty": "OKP", "d": "yours"}]}
    ),
    build_jwt({"alg": "HS256"}, b"{}", noise(31)),
    build_jwt({"typ": "JWT", "alg": ["HS256"]}, b"{}", noise(32)),
    "a basic understanding",
]


def test_detects_valid_credentials_and_ignores_invalid_ones(spark):
    samples = (
        [text for _, text in VALID_CREDENTIALS]
        + INVALID_CREDENTIALS
        + [f"Basic {b64(b'ann:made-up')}"]
    )
    rows = [(n, f"😀 see {text}. And more") for n, text in enumerate(samples)]
    findings = [
        row.secrets
        for row in find_secrets(documents(spark, rows)).sort("doc_id").collect()
    ]
    assert findings == [
        *([(kind, 6, 6 + len(text), True)] for kind, text in VALID_CREDENTIALS),
        *([] for _ in INVALID_CREDENTIALS),
        [("basic_login", 12, 28, True)],
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sampled_from(
        [build_rsa_key(), ED25519_KEY, build_openssh_key(), PGP_KEY, PRIVATE_JWK]
    ),
    st.data(),
)
def test_parsers_do_not_raise_on_corrupted_keys(key, data):
    offset = data.draw(st.integers(0, 40))
    inserted_bytes = data.draw(st.binary(max_size=3))
    num_removed = data.draw(st.integers(0, 900))
    corrupted_key = key[:offset] + inserted_bytes + key[offset + num_removed :]
    assert (classify_private_key(corrupted_key) or "_private_key").endswith(
        "_private_key"
    )


def test_regex_findings_match_brute_force(spark, tmp_path):
    patterns = [
        (
            "assign",
            r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)",
            2,
            12,
        ),
        ("access", r"AKIA[A-Z0-9]+", 0, 18),
        ("hex", r"[0-9a-f]+", 0, 16),
    ]

    def build_expected_row(doc_id, text):
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_length) in enumerate(patterns)
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[group]) >= min_length
        )
        joined_spans = ",".join(span for *_, span in spans)
        counts = [
            sum(span[1] == pattern_index for span in spans)
            for pattern_index in range(3)
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(joined_spans.encode()).hexdigest(),
            joined_spans,
            0,
        )

    rng = random.Random(6)
    fragments = [
        "Token=",
        "API_KEY': '",
        "to\N{KELVIN SIGN}en=",
        "ſecret=",
        "passwd :",
        "AKIA",
    ]
    fragments += [" ", "é", "0123456", "abcdef012", "ZZ77ZZ7", "\n", "😀"]
    rows = [(n, "".join(rng.choices(fragments, k=12))) for n in range(1500)] + [
        (None, None),
        (1, ""),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = queries.secret_findings(spark, str(tmp_path))
    assert_same_rows(report, (build_expected_row(*row) for row in rows))


def test_redacts_secrets_and_handles_edge_cases(spark):
    padding = "ey" * 300_000 + " " + "-----BEGIN PRIVATE KEY-----" * 5000 + " "
    rows = [
        (1, f"token={SIGNED_JWT}, {'ab' * 8}"),
        (2, None),
        (3, ""),
        *[(None, padding + SIGNED_JWT)] * 2,
    ]
    corpus = with_clashing_columns(documents(spark, rows), "secrets")
    common_expected = [(2, None), (3, ""), *[(None, padding + "#")] * 2]
    redacted = redact_secrets(corpus, mask="#").select("doc_id", "text")
    assert_same_rows(redacted, [(1, "#, #"), *common_expected])
    redacted_confirmed = redact_secrets(corpus, confirmed_only=True, mask="#").select(
        "doc_id", "text"
    )
    assert_same_rows(redacted_confirmed, [(1, f"#, {'ab' * 8}"), *common_expected])
    results = find_secrets(corpus).collect()
    assert sorted(len(row.secrets) for row in results) == [0, 0, 1, 1, 3]
    assert_clashing_columns_preserved(results)
    assert find_secrets(corpus.limit(0)).collect() == []
