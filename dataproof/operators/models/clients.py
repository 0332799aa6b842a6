"""Built-in model clients: a command-line wrapper and stubs for offline runs."""

import subprocess
from collections.abc import Sequence

from dataproof.operators.models.generation import Model, ModelClient, ModelRequest


def command_model(
    command: Sequence[str], timeout_seconds: float = 120, **model_options: float
) -> Model:
    """Create a model from a command that reads a prompt on stdin and writes a reply to stdout.

    The command must be installed on the executors. A timeout or non-zero exit code counts as a
    failed attempt. `model_options` are passed to `Model`.
    """

    def run_command(request: ModelRequest) -> str:
        return subprocess.run(
            command,
            input=request.prompt,
            capture_output=True,
            encoding="utf-8",
            timeout=timeout_seconds,
            check=True,
        ).stdout

    return Model(lambda: run_command, **model_options)


def local_model(client: ModelClient) -> Model:
    """Wrap a local function as a model. Calls are not rate limited and are free to repeat."""
    return Model(
        lambda: client,
        seconds_between_attempts=0,
        seconds_between_requests=0,
        max_concurrent_calls=None,
        requests_per_commit=None,
    )


def unreliable_echo(request: ModelRequest) -> str:
    """Report the prompt size, using it to deterministically simulate each kind of failure."""
    size = len(request.prompt.encode())
    if request.attempt > size % 4:
        return "ERROR: refused" if size % 25 == 0 else f"Explore {size} bytes."
    if request.attempt == 1:
        raise ConnectionError("The stand-in dropped the connection.")
    return "" if request.attempt == 2 else "Error: busy"


def busy_describer(request: ModelRequest) -> str:
    """Return a description based on the document name after 0 to 3 simulated busy errors."""
    if request.attempt <= len(request.context["excerpt"].encode()) % 4:
        return "Error: busy"
    return f"Explore {request.context['name']}."
