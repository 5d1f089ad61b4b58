"""The three network architectures and their tensor shapes for a given input size and layer widths.

ReLU and max pooling commute in both the forward and backward pass, so pooling is applied first
and ReLU processes only a quarter of the values.
"""

from deckvision.networks.layers import (
    BatchNorm,
    Chain,
    ChannelMean,
    Conv,
    Dense,
    Dropout,
    MaxPool,
    Relu,
    ResidualBlock,
)

COLOUR_CHANNELS = 3

# Number of bottleneck blocks in each stage of ResNet-50 (He et al. 2016).
STAGE_BLOCKS = (3, 4, 6, 3)

Shapes = dict[str, tuple[int, ...]]


def _build_strided_network() -> Chain:
    layers = [Conv("conv1", stride=2, is_first=True), Relu()]
    layers += [Conv("conv2", stride=2), MaxPool(), Relu()]
    layers += [Conv("conv3", stride=2), MaxPool(), Relu()]
    return Chain(*layers, Conv("conv4", stride=2), Relu(), Dense("linear"))


def _build_batchnorm_network() -> Chain:
    layers = []
    for n in (1, 2, 3):
        layers += [Conv(f"conv{n}", is_first=n == 1), BatchNorm(f"bn{n}")]
        layers += [MaxPool(), Relu(), Dropout()]
    return Chain(*layers, Dense("lin1"), Relu(), Dropout(), Dense("out"))


def _build_bottleneck(stage: int, block: int) -> ResidualBlock:
    name = f"layer{stage}.{block}"
    stride = 2 if stage > 1 and block == 0 else 1
    body = [Conv(f"{name}.conv1", 1), BatchNorm(f"{name}.bn1"), Relu()]
    body += [Conv(f"{name}.conv2", 3, stride), BatchNorm(f"{name}.bn2"), Relu()]
    body += [Conv(f"{name}.conv3", 1), BatchNorm(f"{name}.bn3")]
    projection = Chain(
        Conv(f"{name}.downsample.0", 1, stride), BatchNorm(f"{name}.downsample.1")
    )
    return ResidualBlock(Chain(*body), projection if block == 0 else Chain())


def _build_resnet() -> Chain:
    layers = [Conv("conv1", 7, 2, is_first=True), BatchNorm("bn1"), MaxPool(3), Relu()]
    for stage, n_blocks in enumerate(STAGE_BLOCKS, start=1):
        for block in range(n_blocks):
            layers += [_build_bottleneck(stage, block), Relu()]
    return Chain(*layers, ChannelMean(), Dense("fc"))


NETWORKS = {
    "strided": _build_strided_network(),
    "batchnorm": _build_batchnorm_network(),
    "resnet": _build_resnet(),
}


def get_head_name(network: str) -> str:
    """Return the name of the network's last layer."""
    return NETWORKS[network].layers[-1].name


def get_layer_name(param: str) -> str:
    """Return a parameter's layer name, e.g. 'layer1.0.bn2' for 'layer1.0.bn2.weight'."""
    return param.rpartition(".")[0]


def tensor_shapes(network: str, side: int, widths: dict[str, int]) -> Shapes:
    """Return a network's tensor shapes, given the output widths of its conv and dense layers."""
    if network not in NETWORKS:
        raise ValueError(
            f"unknown network {network!r}; known are {', '.join(NETWORKS)}"
        )
    shapes = {}
    try:
        NETWORKS[network].plan(COLOUR_CHANNELS, side, widths, shapes)
    except KeyError as missing_layer:
        raise ValueError(
            f"the {network} network needs a layer {missing_layer}"
        ) from None
    if side < 1 or any(0 in shape for shape in shapes.values()):
        raise ValueError(
            f"an input side of {side} is too small for the {network} network"
        )
    return shapes


def validate_shapes(network: str, side: int, shapes: Shapes) -> None:
    """Raise ValueError unless ``shapes`` matches the network. Convolution biases are optional."""
    widths = {
        get_layer_name(p): shape[0]
        for p, shape in shapes.items()
        if p.endswith(".weight") and shape
    }
    expected = tensor_shapes(network, side, widths)
    optional = {
        f"{get_layer_name(param)}.bias"
        for param, shape in expected.items()
        if len(shape) == 4
    }
    for param in sorted(shapes.keys() | (expected.keys() - optional)):
        if shapes.get(param) != expected.get(param):
            raise ValueError(
                f"{param} is {shapes.get(param, 'missing')}, but the {network} network "
                f"needs {expected.get(param, 'no such tensor')}"
            )
