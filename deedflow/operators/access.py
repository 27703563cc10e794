"""Access control: group membership, permissions, command authorization and row-level rules.

These jobs compute entitlements from the policy tables and are not a security boundary. Implied groups are resolved on
the small policy side, so the large membership table is joined only once.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    lit,
    map_from_entries,
    regexp_extract,
    size,
    struct,
    when,
)

from deedflow import reasons
from deedflow.functions.rules import first_failure_reason
from deedflow.model import MANAGER, NEW, OFFER, PERMISSIONS, PROPERTY, TABLE_BY_MODEL
from deedflow.scaling.graphs import transitive_closure
from deedflow.scaling.joins import KeyPrefilter, left_lookup, lookup, should_prefilter
from deedflow.sources.scratch import materialize
from deedflow.tables import Tables, union_all

# Permission to accept and refuse offers. Granted through the manager group; it has no flag in access_rights.
_DECIDE = "decide"

# Maps each verb to its required permission and the model it applies to (None means all models).
_ACTIONS = {
    "create": ("perm_create", None),
    "copy": ("perm_create", None),
    "write": ("perm_write", None),
    "unlink": ("perm_unlink", None),
    "sell": ("perm_write", PROPERTY),
    "cancel": ("perm_write", PROPERTY),
    "accept": (_DECIDE, OFFER),
    "refuse": (_DECIDE, OFFER),
}

_READ = "perm_read"
_TARGET_KEYS = [f"{model}_id" for model in TABLE_BY_MODEL]
_STATE_RULE_PATTERN = r"(?s)\Astate = '(.*)'\z"


def _required_permission() -> Column:
    return coalesce(
        *(
            when(
                (col("verb") == verb) & (col("model") == model if model else lit(True)),
                permission,
            )
            for verb, (permission, model) in _ACTIONS.items()
        )
    )


class AccessPolicy:
    """The access policy defined by ``user_groups``, ``group_implied``, ``access_rights`` and ``record_rules``."""

    def __init__(self, tables: Tables) -> None:
        self._tables = tables
        self._memberships = tables.user_groups.select("user_id", "group_name")

    @cached_property
    def _implied(self) -> DataFrame:
        edges = self._tables.group_implied.select("group_name", "implied_group")
        return transitive_closure(edges.toDF("src", "dst")).toDF(*edges.columns)

    def _inherited(self, group_policy: DataFrame) -> DataFrame:
        """Return each group's own policy rows plus those inherited from its implied groups."""
        inherited = group_policy.withColumnRenamed("group_name", "implied_group").join(
            self._implied, "implied_group"
        )
        return group_policy.unionByName(inherited.drop("implied_group"))

    def effective_groups(self) -> DataFrame:
        """Return each user's groups, with a ``direct`` flag that is false for memberships that are only implied."""
        implied = lookup(
            self._memberships, self._implied, "group_name", "inner"
        ).select("user_id", "implied_group")
        memberships = self._memberships.withColumn("direct", lit(True)).union(
            implied.withColumn("direct", lit(False))
        )
        return memberships.groupBy("user_id", "group_name").agg(
            bool_or("direct").alias("direct")
        )

    def managers(self) -> DataFrame:
        """Return the ``user_id`` of every direct or implied member of the manager group."""
        manager_groups = self._implied.where(col("implied_group") == MANAGER)
        memberships = lookup(self._memberships, manager_groups, "group_name")
        return (
            memberships.where(coalesce("implied_group", "group_name") == MANAGER)
            .select("user_id")
            .distinct()
        )

    def effective_permissions(self) -> DataFrame:
        """Return the four permission flags for every user and model in the policy. Flags are false unless granted."""
        access_rights = self._tables.access_rights
        models = access_rights.agg(collect_set("model")).scalar()
        membership_models = self._memberships.withColumn("model", models).withColumn(
            "model", explode("model")
        )
        return (
            lookup(
                membership_models,
                self._inherited(access_rights),
                ["group_name", "model"],
            )
            .groupBy("user_id", "model")
            .agg(*((count_if(flag) > 0).alias(flag) for flag in PERMISSIONS))
        )

    def _grants(self, permissions: set[str], model: str | None) -> DataFrame:
        """Return the distinct ``(user_id, model, right)`` grants for the given permissions."""
        manager_grants = self.managers().select(
            "user_id", lit(OFFER).alias("model"), lit(_DECIDE).alias("right")
        )
        flags = [flag for flag in PERMISSIONS if flag in permissions]
        if not flags:
            return manager_grants
        acl = self._tables.access_rights
        acl = acl.where(col("model") == model) if model else acl
        group_grants = (
            acl.unpivot(["group_name", "model"], flags, "right", "granted")
            .where("granted")
            .drop("granted")
        )
        user_grants = lookup(
            self._memberships, self._inherited(group_grants), "group_name", "inner"
        )
        grants = user_grants.select("user_id", "model", "right").distinct()
        return grants.unionByName(manager_grants) if _DECIDE in permissions else grants

    def authorize(
        self, commands: DataFrame, model: str | None = None, verbs: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate commands and add a rejection ``reason``, which is null if the user is authorized.

        Target rows and values are not checked. ``model`` and ``verbs`` optionally filter the commands.
        """
        if model:
            commands = commands.where(col("model") == model)
        if verbs:
            commands = commands.where(col("verb").isin(*verbs))
        return self._with_reason(commands.dropDuplicates(["cmd_id"]), model, verbs)

    def authorize_queue(self, commands: DataFrame) -> DataFrame:
        """Run ``authorize`` on a full stored queue. Unique, authorized commands (the common case) skip the shuffle."""
        if not should_prefilter(commands):
            return self.authorize(commands)
        user_actions = self._with_reason(
            commands.select("user_id", "model", "verb").distinct()
        )
        denied = KeyPrefilter(
            commands,
            materialize(user_actions.where(col("reason").isNotNull()).drop("reason")),
        )
        duplicates = KeyPrefilter(
            commands,
            materialize(
                commands.groupBy("cmd_id").count().where("count > 1").select("cmd_id")
            ),
        )
        unique = duplicates.rest(commands)
        if unique is None:
            return self.authorize(commands)
        return union_all(
            self.authorize(union_all(duplicates.near(commands), denied.near(unique))),
            denied.rest(unique),
        )

    def _with_reason(
        self, commands: DataFrame, model: str | None = None, verbs: Sequence[str] = ()
    ) -> DataFrame:
        grants = self._grants({_ACTIONS[verb][0] for verb in verbs or _ACTIONS}, model)
        with_permission = commands.withColumn("right", _required_permission())
        is_denied = col("granted").isNull()
        reason = first_failure_reason(
            (col("right").isNull(), reasons.UNKNOWN_ACTION),
            (is_denied & (col("right") == _DECIDE), reasons.NOT_MANAGER),
            (is_denied, reasons.ACCESS_DENIED),
        )
        with_grants = left_lookup(
            with_permission,
            grants.withColumn("granted", lit(True)),
            "user_id",
            "model",
            "right",
        )
        return with_grants.withColumn("reason", reason).drop("right", "granted")

    def _scopes(self, condition: Column) -> DataFrame:
        """Return ``granted`` and the applicable ``rules`` for each user, model and ``right`` matching ``condition``.

        Predicates are parsed as data and never executed: null and ``true`` match all rows, ``state = 'X'`` matches
        that state, and anything else matches no rows. Each ``rules`` array is bounded by the policy's rule count.
        """

        def unpivot_permissions(df: DataFrame, *columns: Column) -> DataFrame:
            flags = df.unpivot(
                ["group_name", "model", *columns], list(PERMISSIONS), "right", "applies"
            )
            return flags.where(col("applies") & condition)

        predicate = coalesce("predicate", lit("true"))
        rule = struct(
            "group_name",
            (predicate == "true").alias("admits_all"),
            when(
                predicate.rlike(_STATE_RULE_PATTERN),
                regexp_extract(predicate, _STATE_RULE_PATTERN, 1),
            ).alias("state"),
        )
        grants = unpivot_permissions(self._tables.access_rights)
        rules = unpivot_permissions(self._tables.record_rules, rule.alias("rule"))
        policy = union_all(grants.withColumnRenamed("applies", "granted"), rules)
        return (
            lookup(self._memberships, self._inherited(policy), "group_name")
            .groupBy("user_id", "model", "right")
            .agg(
                bool_or("granted").alias("granted"), collect_set("rule").alias("rules")
            )
        )

    def read_scopes(self, model: str) -> DataFrame:
        """Return each user's read scope: ``can_read``, ``unrestricted``, and the ``states`` allowed if restricted.

        Users with no applicable row-level rules are unrestricted.
        """
        scopes = self._scopes((col("model") == model) & (col("right") == _READ))
        rules = flatten(collect_list("rules"))
        return scopes.groupBy("user_id").agg(
            (count_if("granted") > 0).alias("can_read"),
            _passes_rules(rules, lit(None)).alias("unrestricted"),
            array_distinct(array_compact(rules["state"])).alias("states"),
        )

    def enforce_row_rules(self, commands: DataFrame) -> DataFrame:
        """Check each distinct command against permissions and row-level rules.

        Returns the rejection ``reason``, the group whose rule allowed the command (``admitted_by``), and whether the
        user can read the existing target row (``readable``). Create and copy commands are evaluated against the row
        they would insert, and all other commands against their target row.
        """
        model = col("model")
        verb = col("verb")
        target = col("target")
        checked = self.authorize(
            commands.select("cmd_id", "user_id", model, verb, "state", *_TARGET_KEYS)
        )
        checked = checked.withColumn(
            "id",
            coalesce(
                *(when(model == name, col(f"{name}_id")) for name in TABLE_BY_MODEL)
            ),
        )
        checked = materialize(
            checked.withColumn("id", when(verb != "create", col("id"))).drop(
                *_TARGET_KEYS
            )
        )
        with_targets = [
            left_lookup(
                checked.where((model == name) & col("id").isNotNull()),
                _as_targets(self._tables[table]),
                "id",
            )
            for name, table in TABLE_BY_MODEL.items()
        ]
        checked = union_all(*with_targets, checked.where(col("id").isNull()))

        is_insert = verb.isin("create", "copy")
        new_state = when(
            model == PROPERTY, coalesce(when(verb == "create", col("state")), lit(NEW))
        )
        state = when(is_insert, new_state).otherwise(target["state"])
        permission = (
            when(is_insert, "perm_create")
            .when(verb == "unlink", "perm_unlink")
            .otherwise("perm_write")
        )

        scope_map = map_from_entries(
            collect_list(struct("right", struct("granted", "rules")))
        ).alias("scope")
        scopes = (
            self._scopes(lit(True))
            .dropna(subset="model")
            .groupBy("user_id", "model")
            .agg(scope_map)
        )
        rules = col("scope")[permission]["rules"]
        read_scope = col("scope")[_READ]
        checks = [
            (target.isNull() & (verb != "create"), reasons.NOT_FOUND),
            (~_passes_rules(rules, state), reasons.RULE_DENIED),
        ]
        reason = coalesce("reason", first_failure_reason(*checks))
        is_readable = read_scope["granted"].eqNullSafe(True) & _passes_rules(
            read_scope["rules"], target["state"]
        )
        return left_lookup(checked, scopes, "user_id", "model").select(
            "cmd_id",
            reason.alias("reason"),
            when(
                reason.isNull(), array_min(_matching_rules(rules, state)["group_name"])
            ).alias("admitted_by"),
            when(target.isNotNull(), is_readable).alias("readable"),
        )

    def visible_rows(self, df: DataFrame, model: str, user_id: int | None) -> DataFrame:
        """Return the rows of a model that a user can read, using a plain filter to allow predicate pushdown."""
        scope = self.read_scopes(model).where(col("user_id") == lit(user_id)).first()
        if scope is None or not scope.can_read:
            return df.where(lit(False))
        if scope.unrestricted:
            return df
        return df.where(_state_column(df).isin(scope.states))

    def visible_row_counts(self, df: DataFrame, model: str) -> DataFrame:
        """Return ``can_read`` and the ``visible`` row count per user. Rows are counted by state once for all users."""
        state_counts = df.groupBy(_state_column(df).alias("state")).agg(
            count("*").alias("rows")
        )
        total_count = state_counts.agg(F.sum("rows")).scalar()
        user_counts = lookup(
            self.read_scopes(model).withColumn("state", explode_outer("states")),
            state_counts,
            "state",
        )
        visible_count = when(
            col("can_read"),
            when(col("unrestricted"), total_count).otherwise(col("rows")),
        )
        return (
            user_counts.groupBy("user_id", "can_read", "unrestricted")
            .agg(F.sum("rows").alias("rows"))
            .select(
                "user_id", "can_read", coalesce(visible_count, lit(0)).alias("visible")
            )
        )


def _as_targets(df: DataFrame) -> DataFrame:
    return df.select("id", struct(_state_column(df).alias("state")).alias("target"))


def _matching_rules(rules: Column, state: Column) -> Column:
    return F.filter(rules, lambda rule: rule["admits_all"] | (rule["state"] == state))


def _passes_rules(rules: Column, state: Column) -> Column:
    """Return true if no rules apply or at least one rule matches the row."""
    return (
        rules.isNull() | (size(rules) == 0) | (size(_matching_rules(rules, state)) > 0)
    )


def _state_column(df: DataFrame) -> Column:
    """Return the ``state`` column, or null if the model has none, so that state rules match no rows."""
    return col("state") if "state" in df.columns else lit(None).cast("string")
