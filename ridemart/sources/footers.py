"""Read Parquet footer schemas on the executors, using the session's Hadoop file systems.

Spark has no built-in function for this, and a Python reader would not share Hadoop's mounts and
credentials. This module therefore uses Catalyst expressions to invoke Parquet's Java reader, which
is available on every executor. The expression signatures may change between Spark releases, and
this is the only module that depends on them.
"""

from py4j.java_gateway import JavaObject, JVMView
from pyspark.sql import Column, SparkSession

_PARQUET_PACKAGE = "org.apache.parquet"
_JAVA_STRING_CLASS = "java.lang.String"


def read_footer_schema(spark: SparkSession, path_col: str) -> Column:
    """Return a string column with the footer schema fields of each file in ``path_col``."""
    builder = _JavaExpressionBuilder(spark._jvm)
    hadoop_conf = builder.hadoop_settings(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    file_path = builder.new("org.apache.hadoop.fs.Path", builder.text_of(path_col))
    footer = builder.static(
        f"{_PARQUET_PACKAGE}.hadoop.ParquetFileReader.readFooter",
        builder.type_of(f"{_PARQUET_PACKAGE}.hadoop.metadata.ParquetMetadata"),
        hadoop_conf,
        file_path,
    )
    metadata = builder.get(
        footer, "getFileMetaData", f"{_PARQUET_PACKAGE}.hadoop.metadata.FileMetaData"
    )
    schema = builder.get(
        metadata, "getSchema", f"{_PARQUET_PACKAGE}.schema.MessageType"
    )
    return builder.as_text_column(builder.get(schema, "getFields", "java.lang.Object"))


class _JavaExpressionBuilder:
    """Builds Catalyst expressions that evaluate to Java objects."""

    # propagateNull, returnNullable, isDeterministic
    _FLAGS = (True, True, True)

    def __init__(self, jvm: JVMView):
        self._jvm = jvm
        self._spark = jvm.org.apache.spark
        self._expressions = self._spark.sql.catalyst.expressions
        self._nothing = jvm.PythonUtils.toSeq([])
        self._none = jvm.scala.Option.empty()

    def type_of(self, class_name: str) -> JavaObject:
        return self._spark.sql.types.ObjectType(self._class(class_name))

    def hadoop_settings(self, hadoop_conf: JavaObject) -> JavaObject:
        serializable_conf = self._spark.util.SerializableConfiguration(hadoop_conf)
        literal = self._expressions.Literal.fromObject(serializable_conf)
        return self.get(literal, "value", "org.apache.hadoop.conf.Configuration")

    def text_of(self, column: str) -> JavaObject:
        attribute = self._spark.sql.catalyst.analysis.UnresolvedAttribute.quoted(column)
        return self.get(attribute, "toString", _JAVA_STRING_CLASS)

    def new(self, class_name: str, argument: JavaObject) -> JavaObject:
        arg_seq = self._jvm.PythonUtils.toSeq([argument])
        result_type = self.type_of(class_name)
        return self._expressions.objects.NewInstance(
            self._class(class_name),
            arg_seq,
            self._nothing,
            True,
            result_type,
            self._none,
        )

    def get(self, target: JavaObject, method: str, class_name: str) -> JavaObject:
        return self._expressions.objects.Invoke(
            target,
            method,
            self.type_of(class_name),
            self._nothing,
            self._nothing,
            *self._FLAGS,
        )

    def static(
        self, name: str, result_type: JavaObject, *arguments: JavaObject
    ) -> JavaObject:
        class_name, _, method = name.rpartition(".")
        arg_seq = self._jvm.PythonUtils.toSeq(arguments)
        return self._expressions.objects.StaticInvoke(
            self._class(class_name),
            result_type,
            method,
            arg_seq,
            self._nothing,
            *self._FLAGS,
            self._none,
        )

    def as_text_column(self, expr: JavaObject) -> Column:
        string_expr = self.static(
            "org.apache.spark.unsafe.types.UTF8String.fromString",
            self._spark.sql.types.DataTypes.StringType,
            self.get(expr, "toString", _JAVA_STRING_CLASS),
        )
        return Column(self._spark.sql.classic.ExpressionUtils.column(string_expr))

    def _class(self, name: str) -> JavaObject:
        return self._spark.util.Utils.classForName(name, True, False)
