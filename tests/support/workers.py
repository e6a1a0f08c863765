"""A pytest plugin that runs test modules in parallel, with one SparkSession per worker.

Most test time is spent on single-threaded planning of small jobs, so a single session leaves most
cores idle. Each worker requests one module at a time and sends back its test reports.
"""

import os
import subprocess
import sys
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from multiprocessing.connection import Connection, Pipe, wait
from pathlib import Path

import pytest

_MAX_WORKERS = 4
_CORES_PER_WORKER = 2
_BYTES_PER_WORKER = 6 << 30
_READY = "ready"


def pytest_addoption(parser: pytest.Parser) -> None:
    memory = os.sysconf("SC_PHYS_PAGES") * os.sysconf("SC_PAGE_SIZE")
    n_workers = min(
        os.cpu_count() // _CORES_PER_WORKER, memory // _BYTES_PER_WORKER, _MAX_WORKERS
    )
    parser.addoption(
        "--workers", type=int, default=n_workers, help="test modules to run at once"
    )
    parser.addoption(
        "--worker-channel", type=int, help="a worker's file descriptor for reports"
    )


def pytest_runtestloop(session: pytest.Session) -> bool | None:
    option = session.config.option
    if option.worker_channel is not None:
        _Worker(session, Connection(option.worker_channel)).run()
        return True
    modules = sorted({item.path for item in session.items}, key=os.path.getsize)
    n_workers = min(option.workers, len(modules))
    needs_terminal = option.usepdb or option.capture == "no"
    if n_workers < 2 or needs_terminal or option.collectonly or session.testsfailed:
        return None
    with ExitStack() as stack:
        channels = [
            stack.enter_context(_start_worker(session.config, n))
            for n in range(n_workers)
        ]
        _dispatch_modules(session, modules, channels)
    return True


@contextmanager
def _start_worker(config: pytest.Config, number: int) -> Iterator[Connection]:
    """Start a worker that collects the same tests as this process, and yield its connection."""
    parent_conn, child_conn = Pipe()
    command = [sys.executable, "-m", "pytest", *config.invocation_params.args]
    command.append(f"--worker-channel={child_conn.fileno()}")
    if config.option.basetemp:
        command.append(
            f"--basetemp={config.option.basetemp}/worker-{os.getpid()}-{number}"
        )
        Path(config.option.basetemp).mkdir(parents=True, exist_ok=True)
    with subprocess.Popen(
        command,
        cwd=config.invocation_params.dir,
        stdout=subprocess.DEVNULL,
        pass_fds=[child_conn.fileno()],
    ) as process:
        child_conn.close()
        try:
            yield parent_conn
        except BaseException:
            process.terminate()
            raise


def _dispatch_modules(
    session: pytest.Session, modules: list[Path], channels: list[Connection]
) -> None:
    """Dispatch modules to idle workers in reverse order, and log reports as they arrive."""
    config = session.config
    while channels:
        for channel in wait(channels):
            try:
                message = channel.recv()
            except EOFError:
                session.shouldfail = "a worker ended before its tests did"
                break
            if message != _READY:
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=message
                )
                config.hook.pytest_runtest_logreport(report=report)
            elif modules:
                channel.send(modules.pop())
            else:
                channel.send(None)
                channels.remove(channel)
        if session.shouldfail:
            raise session.Failed(session.shouldfail)


class _Worker:
    """Runs the test modules received over a channel and sends back their reports."""

    def __init__(self, session: pytest.Session, channel: Connection):
        self._session, self._channel = session, channel
        session.config.pluginmanager.register(self)

    def run(self) -> None:
        for module in iter(self._next_module, None):
            items = [item for item in self._session.items if item.path == module]
            # Pass the session as the last nextitem so only session-scoped fixtures skip teardown.
            for item, next_item in zip(items, [*items[1:], self._session]):
                item.config.hook.pytest_runtest_protocol(item=item, nextitem=next_item)

    def _next_module(self) -> Path | None:
        self._channel.send(_READY)
        return self._channel.recv()

    def pytest_runtest_logreport(self, report: pytest.TestReport) -> None:
        config = self._session.config
        self._channel.send(
            config.hook.pytest_report_to_serializable(config=config, report=report)
        )
