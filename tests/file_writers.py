"""Writers for the input file formats, used in round-trip tests of the readers."""

import io
import struct
import zipfile
import zlib
from xml.sax.saxutils import escape

import numpy as np
import pyarrow as pa


def build_workbook(rows: list[list], inline: bool = False) -> bytes:
    """Build an XLSX workbook whose first sheet holds `rows` but is stored second, after an empty sheet."""
    shared_strings = []

    def render_cell(address: str, value) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        runs = f"<r><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r>".replace(
            "\r", "_x000D_"
        )
        if inline:
            return f'<c r="{address}" t="inlineStr"><is>{runs}</is></c>'
        shared_strings.append(f"<si>{runs}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    sheet = "".join(
        "<row>"
        + "".join(
            render_cell(f"{chr(65 + col)}{row_number}", value)
            for col, value in enumerate(row)
        )
        + "</row>"
        for row_number, row in enumerate(rows, 1)
    )
    parts = {
        "xl/workbook.xml": """<workbook xmlns="m" xmlns:r="r">
            <sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": """<Relationships xmlns="p">
            <Relationship Id="a" Type="r/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="r/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="c" Type="r/sharedStrings" Target="sharedStrings.xml"/></Relationships>""",
        "xl/worksheets/sheet1.xml": '<worksheet xmlns="m"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="m"><sheetData>{sheet}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="m">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _lzw_compress(data: bytes) -> bytes:
    table, bits, prefix = {}, f"{256:09b}", b""

    def encode(sequence: bytes) -> str:
        return f"{table.get(sequence, sequence[0]):0{(258 + len(table)).bit_length()}b}"

    for byte in (data[i : i + 1] for i in range(len(data))):
        if prefix and prefix + byte not in table:
            bits += encode(prefix)
            table[prefix + byte], prefix = 258 + len(table), b""
            if len(table) == 4094 - 258:
                table, bits = {}, bits + f"{256:012b}"
        prefix += byte
    bits += encode(prefix) + f"{257:0{(259 + len(table)).bit_length()}b}"
    return int(bits + "0" * (-len(bits) % 8), 2).to_bytes((len(bits) + 7) // 8)


_COMPRESSORS = {
    1: bytes,
    5: _lzw_compress,
    8: zlib.compress,
    50000: lambda data: pa.compress(data, "zstd", asbytes=True),
}


def _apply_predictor(chunk: np.ndarray, predictor: int) -> bytes:
    if predictor == 3:
        byte_view = chunk.astype(chunk.dtype.newbyteorder(">"))[:, :, None].view("u1")
        chunk = byte_view.transpose(0, 2, 1).reshape(len(chunk), -1)
    if predictor > 1:
        chunk = np.diff(chunk, axis=1, prepend=chunk.dtype.type(0)).astype(chunk.dtype)
    return chunk.tobytes()


def build_geotiff(
    values: np.ndarray,
    corner=(77.0, 29.0),
    step=0.001,
    epsg=4326,
    nodata=None,
    order="<",
    tile=None,
    strip=4,
    compression=1,
    predictor=1,
    big=False,
) -> bytes:
    values = values.astype(values.dtype.newbyteorder(order))
    height, width = values.shape
    if tile:
        padded = np.pad(
            values, ((0, -height % tile), (0, -width % tile)), constant_values=77
        )
        chunks = [
            padded[top : top + tile, left : left + tile]
            for top in range(0, height, tile)
            for left in range(0, width, tile)
        ]
    else:
        chunks = [values[top : top + strip] for top in range(0, height, strip)]
    chunks = [
        _COMPRESSORS[compression](_apply_predictor(chunk, predictor))
        for chunk in chunks
    ]
    sizes = [len(chunk) for chunk in chunks]
    offsets = 16 + np.cumsum([0, *sizes[:-1]])

    tags = {
        256: (4, [width]),
        257: (4, [height]),
        258: (3, [values.itemsize * 8]),
        259: (3, [compression]),
        317: (3, [predictor]),
        339: (3, ["uif".index(values.dtype.kind) + 1]),
        33550: (12, [step, step, 0]),
        33922: (12, [0, 0, 0, *corner, 0]),
    }
    if tile:
        tags |= {322: (4, [tile]), 323: (4, [tile]), 324: (4, offsets), 325: (4, sizes)}
    else:
        tags |= {278: (4, [strip]), 273: (16 if big else 4, offsets), 279: (4, sizes)}
    if epsg:
        tags[34735] = (3, [1, 1, 0, 1, 2048 if epsg == 4326 else 3072, 0, 1, epsg])
    if nodata is not None:
        tags[42113] = (2, list(f"{nodata}\0".encode()))

    body, entries, (offset_size, offset_format) = (
        b"".join(chunks),
        b"",
        (8, "Q") if big else (4, "I"),
    )
    for tag, (field_type, items) in sorted(tags.items()):
        payload = np.array(
            items, order + {2: "u1", 3: "u2", 4: "u4", 12: "f8", 16: "u8"}[field_type]
        ).tobytes()
        if len(payload) > offset_size:
            payload, body = (
                struct.pack(order + offset_format, 16 + len(body)),
                body + payload,
            )
        entries += struct.pack(
            f"{order}HH{offset_format}{offset_size}s",
            tag,
            field_type,
            len(items),
            payload,
        )
    ifd_offset = 16 + len(body)
    header = (
        struct.pack(order + "HHHQ", 43, 8, 0, ifd_offset)
        if big
        else struct.pack(order + "HI8x", 42, ifd_offset)
    )
    directory = (
        struct.pack(order + ("Q" if big else "H"), len(tags))
        + entries
        + bytes(offset_size)
    )
    return {"<": b"II", ">": b"MM"}[order] + header + body + directory


def build_netcdf(
    times,
    lats,
    lons,
    cubes: dict[str, tuple],
    units="days since 2024-01-01",
    version=1,
    unlimited=False,
) -> bytes:
    """Build a classic NetCDF file. `cubes` maps each data variable's name to its values and attributes."""
    variables = {
        "lat": ([1], np.array(lats, "f8"), {}),
        "lon": ([2], np.array(lons, "f8"), {}),
        "time": (
            [0],
            np.array(times, "i4"),
            {"units": np.frombuffer(units.encode(), "S1")},
        ),
        **{
            name: ([0, 1, 2], values, attributes)
            for name, (values, attributes) in cubes.items()
        },
    }

    def pack_int(number: int) -> bytes:
        return number.to_bytes(8 if version == 5 else 4)

    def pack_array(values: np.ndarray) -> bytes:
        return values.astype(values.dtype.newbyteorder(">")).tobytes() + bytes(
            -values.nbytes % 4
        )

    def pack_type(values: np.ndarray) -> bytes:
        return {"S1": 2, "i2": 3, "i4": 4, "f4": 5, "f8": 6}[
            values.dtype.str[1:]
        ].to_bytes(4)

    def pack_list(tag: int, items: dict[str, bytes]) -> bytes:
        entries = (
            pack_int(len(name))
            + pack_array(np.frombuffer(name.encode(), "S1"))
            + payload
            for name, payload in items.items()
        )
        return (
            (tag if items else 0).to_bytes(4) + pack_int(len(items)) + b"".join(entries)
        )

    def pack_attributes(attributes: dict) -> bytes:
        arrays = {name: np.atleast_1d(value) for name, value in attributes.items()}
        return pack_list(
            12,
            {
                name: pack_type(array) + pack_int(len(array)) + pack_array(array)
                for name, array in arrays.items()
            },
        )

    body, offsets = b"", {}
    record_vars = [
        name for name, (axes, *_) in variables.items() if unlimited and axes[0] == 0
    ]
    chunks = [
        (name, values)
        for name, (_, values, _) in variables.items()
        if name not in record_vars
    ]
    chunks += [
        (name, variables[name][1][step : step + 1])
        for step in range(len(times))
        for name in record_vars
    ]
    for name, values in chunks:
        offsets.setdefault(name, len(body))
        body += pack_array(values)

    def build_header(header_size: int) -> bytes:
        dimensions = {
            "time": pack_int(0 if unlimited else len(times)),
            "lat": pack_int(len(lats)),
            "lon": pack_int(len(lons)),
        }
        variable_entries = {
            name: pack_int(len(axes))
            + b"".join(map(pack_int, axes))
            + pack_attributes(attributes)
            + pack_type(values)
            + pack_int(len(pack_array(values[:1] if name in record_vars else values)))
            + (header_size + offsets[name]).to_bytes(4 if version == 1 else 8)
            for name, (axes, values, attributes) in variables.items()
        }
        global_attributes = pack_attributes({"title": np.frombuffer(b"cube", "S1")})
        preamble = b"CDF" + bytes([version]) + pack_int(len(times) if unlimited else 0)
        return (
            preamble
            + pack_list(10, dimensions)
            + global_attributes
            + pack_list(11, variable_entries)
        )

    return build_header(len(build_header(0))) + body
