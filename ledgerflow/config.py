"""Protocol constants and payload layout.

A lending deployment is identified by its event selectors and contract
addresses, all 32-byte words. ``DEFAULT_CONFIG`` describes the deployment the
bundled event-log tables were recorded from; ``MAINNET_CONFIG`` holds the
production addresses of the same protocol, for running the jobs on a real
chain export.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def word(hex_text: str) -> bytes:
    """A 32-byte big-endian word from its ``0x``-prefixed hex form."""
    raw = bytes.fromhex(hex_text.removeprefix("0x").rjust(64, "0"))
    if len(raw) != 32:
        raise ValueError(f"not a 32-byte word: {hex_text}")
    return raw


@dataclass(frozen=True)
class PayloadLayout:
    """1-based positions of decoded fields in the ``keys`` and ``data`` arrays.

    Position and liquidation events share one layout; accumulator updates
    carry the pool and asset in ``keys`` and the accumulator (scaled by
    10^18) in ``data``.
    """

    pool_key: int = 2
    collateral_key: int = 3
    debt_key: int = 4
    user_key: int = 5
    liquidator_key: int = 6
    amount_deposited: int = 1
    collateral_sign: int = 3
    collateral_shares_delta: int = 4
    amount_borrowed: int = 7
    debt_sign: int = 9
    nominal_debt_delta: int = 10
    bad_debt: int = 13
    bad_debt_sign: int = 14
    accumulator_pool_key: int = 2
    accumulator_asset_key: int = 3
    accumulator_value: int = 15

    # Array lengths each event kind needs for a complete decode.
    position_keys_needed: int = 5
    position_data_needed: int = 14
    liquidation_keys_needed: int = 6
    liquidation_data_needed: int = 14
    accumulator_keys_needed: int = 3
    accumulator_data_needed: int = 15


@dataclass(frozen=True)
class ProtocolConfig:
    position_selector: bytes
    liquidation_selector: bytes
    accumulator_selector: bytes
    increase_lever_selector: bytes
    decrease_lever_selector: bytes
    transfer_selector: bytes
    approval_selector: bytes
    lending_contracts: tuple[bytes, ...]
    multiply_contract: bytes | None = None
    start_date: dt.date = dt.date(2024, 7, 1)
    layout: PayloadLayout = field(default_factory=PayloadLayout)

    @property
    def lever_selectors(self) -> tuple[bytes, bytes]:
        return (self.increase_lever_selector, self.decrease_lever_selector)

    @property
    def lending_selectors(self) -> tuple[bytes, bytes]:
        """Selectors of events that move a position: changes and liquidations."""
        return (self.position_selector, self.liquidation_selector)

    @property
    def protocol_selectors(self) -> tuple[bytes, bytes, bytes]:
        return (self.position_selector, self.liquidation_selector, self.accumulator_selector)


# Event selectors and contract addresses of the deployment recorded in the
# bundled event-log tables (position change, liquidation, accumulator update,
# IncreaseLever, DecreaseLever, Transfer, Approval; core and extension lending
# contracts; multiply contract).
DEFAULT_CONFIG = ProtocolConfig(
    position_selector=word("0x0048257f0972a7b95afd3e85c092a189f8b7a6f95305fa0ccf72847d2508075f"),
    liquidation_selector=word("0x01da8cff1fd8f9a0c23d6eeeefc3413ebb1df1f1603e5a6c5d8c7b271f1cb3b3"),
    accumulator_selector=word("0x03069abec841c007086a7b3b59233316e3f0149ba21ddc2c5914c59b2a4c551e"),
    increase_lever_selector=word("0x0207b899ac05839fc77ac6c762eecabf17763ac4cc453c61265900ba221897fa"),
    decrease_lever_selector=word("0x008166f18ad388e1d00bd5161cbb79a5115fc939cdcf296b1c138ead93d7376d"),
    transfer_selector=word("0x02dd1f02fdae4b745971e24428dac3af448f5372faa758c0b5d6e8c5a219a043"),
    approval_selector=word("0x033c3efe7be6e4d3c66fe4a6bbf13e32908363e067a5012ed64ff732c2eb4598"),
    lending_contracts=(
        word("0x0314c1a1a6c76fd282d087d0c81cf4c293ea85fa54aa5a7b7ae5a45d2ab0a465"),
        word("0x00603259fb012a1f5f2e40bb818d24026cd73d6c490cfb22533595d4e9043359"),
    ),
    multiply_contract=word("0x024f7e6a62e164c14e21e566b69bf24c4dc5087fdffbd0a1c42a76591dab5208"),
)

# Production selectors and lending contracts of the protocol on StarkNet
# mainnet (position change, liquidation, accumulator update, IncreaseLever,
# DecreaseLever; lending contracts A and B). Transfer and Approval are the
# chain's standard token event selectors.
MAINNET_CONFIG = ProtocolConfig(
    position_selector=word("0x003dfe6670b0f4e60f951b8a326e7467613b2470d81881ba2deb540262824f1e"),
    liquidation_selector=word("0x03731bef77d4371d61d696ce475c60d128c4e2c7bba44336635a540d6b180e88"),
    accumulator_selector=word("0x00e623beb06d0cfbe7f7877cf06290a77c803ca8fde4b54a68b241607c7cc8cc"),
    increase_lever_selector=word("0x00176572435ba3db5514722152d1b52139784dc247cb39146c98a0a013e07ea3"),
    decrease_lever_selector=word("0x032a51115a09e849099ad0a4554c619ab37b758b97b43efc3c99db9df31b1111"),
    transfer_selector=word("0x0099cd8bde557814842a3121e8ddfd433a539b8c9f14bf31ebf108d12e6196e9"),
    approval_selector=word("0x0134692b230b9e1ffa39098904722134159652b09c5bc41d88d6698779d228ff"),
    lending_contracts=(
        word("0x02545b2e5d519fc230e9cd781046d3a64e092114f07e44771e0d719d148725ef"),
        word("0x000d8d6dfec4d33bfb6895de9f3852143a17c6f92fd2a21da3d6924d34870160"),
    ),
)
