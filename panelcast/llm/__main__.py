import warnings

from panelcast import llm
from panelcast.cli import main
from panelcast.llm.inputs import InsecureKeyWarning

warnings.simplefilter("error", InsecureKeyWarning)
main(packages=[llm])
