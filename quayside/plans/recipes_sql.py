"""The recipe reports in DuckDB SQL."""

RECIPES_WITH_INGREDIENT = (
    "SELECT * FROM recipes WHERE list_contains(ingredient_parts, 'apple')"
)

RECIPE_INGREDIENT_FLAG = """
    SELECT recipe_id, ingredient_parts,
           CASE WHEN list_contains(ingredient_parts, 'apple') THEN true
                WHEN len(ingredient_parts) = list_count(ingredient_parts) THEN false END AS contains_apple
    FROM recipes
"""

RECIPE_INGREDIENT_ROWS = """
    SELECT recipe_id, recipe_name, unnest(if(len(ingredient_parts) > 0, ingredient_parts, [NULL])) AS ingredient
    FROM recipes
"""

RECIPE_INGREDIENT_PAIRS = """
    WITH uses AS (
        SELECT *, count(*) OVER (PARTITION BY ingredient) AS recipes
        FROM (SELECT DISTINCT recipe_id, lower(trim(unnest(ingredient_parts), ' ')) AS ingredient FROM recipes)
        WHERE ingredient <> ''
    )
    SELECT a.ingredient AS ingredient_a, b.ingredient AS ingredient_b, count(*) AS recipe_count,
           count(*) * (SELECT count(DISTINCT recipe_id) FROM uses) / (a.recipes * b.recipes) AS lift
    FROM uses a JOIN uses b ON a.recipe_id = b.recipe_id AND a.ingredient < b.ingredient
    GROUP BY a.ingredient, b.ingredient, a.recipes, b.recipes
    HAVING recipe_count >= 3
"""
