"""Loader for the package's Java classes, which run in the executor JVMs.

Classes are compiled on first use by Janino, which ships with Spark, so the package needs neither a
build step nor a JDK.
"""

import threading
import uuid
import weakref
import zipfile
from importlib import resources

from pyspark import SparkContext, SparkFiles

_class_cache = weakref.WeakKeyDictionary()
_compile_lock = threading.Lock()


def new_instance(sc: SparkContext, package: str, name: str):
    """Instantiate the class in the package's ``<name>.java`` and make it loadable on executors."""
    with _compile_lock:
        compiled_classes = _class_cache.setdefault(sc, {})
        if (package, name) not in compiled_classes:
            compiled_classes[package, name] = _compile_class(sc, package, name)
    return compiled_classes[package, name].newInstance()


def _compile_class(sc: SparkContext, package: str, name: str):
    compiler = sc._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook((resources.files(package) / f"{name}.java").read_text())
    jar_path = f"{SparkFiles.getRootDirectory()}/{name}-{uuid.uuid4().hex}.jar"
    with zipfile.ZipFile(jar_path, "x") as archive:
        for class_name, bytecode in compiler.getBytecodes().items():
            archive.writestr(f"{class_name.replace('.', '/')}.class", bytes(bytecode))
    sc._jsc.addJar(jar_path)
    return compiler.getClassLoader().loadClass(f"{package}.{name}")
